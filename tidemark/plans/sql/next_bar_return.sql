-- The label: next row's close over this close, minus one.
WITH clean AS (
  SELECT symbol, ts, open, high, low, close, volume,
         row_number() OVER (PARTITION BY symbol ORDER BY ts, open, high, low, close, volume) AS seq
  FROM bars
  WHERE symbol IS NOT NULL AND ts IS NOT NULL AND isfinite(open) AND isfinite(high)
    AND isfinite(low) AND isfinite(close) AND isfinite(volume)
)
SELECT symbol, seq, ts, round(lead(close, 1) OVER (PARTITION BY symbol ORDER BY seq) / nullif(close, 0) - 1, 6) + 0.0 AS target_return
FROM clean
