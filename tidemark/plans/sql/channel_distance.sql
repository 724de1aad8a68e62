-- Distance of the close from the highest high and lowest low of the last 20 and 50 rows.
WITH clean AS (
  SELECT symbol, ts, open, high, low, close, volume,
         row_number() OVER (PARTITION BY symbol ORDER BY ts, open, high, low, close, volume) AS seq
  FROM bars
  WHERE symbol IS NOT NULL AND ts IS NOT NULL AND isfinite(open) AND isfinite(high)
    AND isfinite(low) AND isfinite(close) AND isfinite(volume)
), c AS (
  SELECT symbol, seq, ts, close,
    CASE WHEN seq >= 20 THEN max(high) OVER (PARTITION BY symbol ORDER BY seq ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) END AS h20,
    CASE WHEN seq >= 20 THEN min(low) OVER (PARTITION BY symbol ORDER BY seq ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) END AS l20,
    CASE WHEN seq >= 50 THEN max(high) OVER (PARTITION BY symbol ORDER BY seq ROWS BETWEEN 49 PRECEDING AND CURRENT ROW) END AS h50,
    CASE WHEN seq >= 50 THEN min(low) OVER (PARTITION BY symbol ORDER BY seq ROWS BETWEEN 49 PRECEDING AND CURRENT ROW) END AS l50
  FROM clean
)
SELECT symbol, seq, ts,
  round((close - h20) / nullif(h20, 0), 6) + 0.0 AS distance_high_20, round((close - l20) / nullif(l20, 0), 6) + 0.0 AS distance_low_20,
  round((close - h50) / nullif(h50, 0), 6) + 0.0 AS distance_high_50, round((close - l50) / nullif(l50, 0), 6) + 0.0 AS distance_low_50
FROM c
