-- 20-row Bollinger bands at two sample deviations.
WITH clean AS (
  SELECT symbol, ts, open, high, low, close, volume,
         row_number() OVER (PARTITION BY symbol ORDER BY ts, open, high, low, close, volume) AS seq
  FROM bars
  WHERE symbol IS NOT NULL AND ts IS NOT NULL AND isfinite(open) AND isfinite(high)
    AND isfinite(low) AND isfinite(close) AND isfinite(volume)
), b AS (
  SELECT symbol, seq, ts,
    CASE WHEN seq >= 20 THEN avg(close) OVER w END AS m,
    CASE WHEN seq >= 20 THEN stddev_samp(close) OVER w END AS s
  FROM clean WINDOW w AS (PARTITION BY symbol ORDER BY seq ROWS BETWEEN 19 PRECEDING AND CURRENT ROW)
)
SELECT symbol, seq, ts, round(m, 6) + 0.0 AS bollinger_middle, round(m + 2 * s, 6) + 0.0 AS bollinger_upper,
  round(m - 2 * s, 6) + 0.0 AS bollinger_lower, round(((m + 2 * s) - (m - 2 * s)) / nullif(m, 0), 6) + 0.0 AS bollinger_bandwidth
FROM b
