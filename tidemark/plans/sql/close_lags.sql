-- Closes 1, 2, 3, 5, 10, 20 and 50 rows earlier in the symbol's series.
WITH clean AS (
  SELECT symbol, ts, open, high, low, close, volume,
         row_number() OVER (PARTITION BY symbol ORDER BY ts, open, high, low, close, volume) AS seq
  FROM bars
  WHERE symbol IS NOT NULL AND ts IS NOT NULL AND isfinite(open) AND isfinite(high)
    AND isfinite(low) AND isfinite(close) AND isfinite(volume)
)
SELECT symbol, seq, ts,
  round(lag(close, 1) OVER w, 6) + 0.0 AS close_lag_1, round(lag(close, 2) OVER w, 6) + 0.0 AS close_lag_2,
  round(lag(close, 3) OVER w, 6) + 0.0 AS close_lag_3, round(lag(close, 5) OVER w, 6) + 0.0 AS close_lag_5,
  round(lag(close, 10) OVER w, 6) + 0.0 AS close_lag_10, round(lag(close, 20) OVER w, 6) + 0.0 AS close_lag_20,
  round(lag(close, 50) OVER w, 6) + 0.0 AS close_lag_50
FROM clean WINDOW w AS (PARTITION BY symbol ORDER BY seq)
