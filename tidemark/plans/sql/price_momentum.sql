-- Absolute close change over 5, 10 and 20 rows.
WITH clean AS (
  SELECT symbol, ts, open, high, low, close, volume,
         row_number() OVER (PARTITION BY symbol ORDER BY ts, open, high, low, close, volume) AS seq
  FROM bars
  WHERE symbol IS NOT NULL AND ts IS NOT NULL AND isfinite(open) AND isfinite(high)
    AND isfinite(low) AND isfinite(close) AND isfinite(volume)
)
SELECT symbol, seq, ts,
  round(close - lag(close, 5) OVER w, 6) + 0.0 AS momentum_5,
  round(close - lag(close, 10) OVER w, 6) + 0.0 AS momentum_10,
  round(close - lag(close, 20) OVER w, 6) + 0.0 AS momentum_20
FROM clean WINDOW w AS (PARTITION BY symbol ORDER BY seq)
