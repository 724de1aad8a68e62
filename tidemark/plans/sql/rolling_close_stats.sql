-- Rolling mean and sample standard deviation of the last n closes, full frames only.
WITH clean AS (
  SELECT symbol, ts, open, high, low, close, volume,
         row_number() OVER (PARTITION BY symbol ORDER BY ts, open, high, low, close, volume) AS seq
  FROM bars
  WHERE symbol IS NOT NULL AND ts IS NOT NULL AND isfinite(open) AND isfinite(high)
    AND isfinite(low) AND isfinite(close) AND isfinite(volume)
)
SELECT symbol, seq, ts
  , round(CASE WHEN seq >= 5 THEN avg(close) OVER (PARTITION BY symbol ORDER BY seq ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) END, 6) + 0.0 AS rolling_mean_5
  , round(CASE WHEN seq >= 5 THEN stddev_samp(close) OVER (PARTITION BY symbol ORDER BY seq ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) END, 6) + 0.0 AS rolling_std_5
  , round(CASE WHEN seq >= 10 THEN avg(close) OVER (PARTITION BY symbol ORDER BY seq ROWS BETWEEN 9 PRECEDING AND CURRENT ROW) END, 6) + 0.0 AS rolling_mean_10
  , round(CASE WHEN seq >= 10 THEN stddev_samp(close) OVER (PARTITION BY symbol ORDER BY seq ROWS BETWEEN 9 PRECEDING AND CURRENT ROW) END, 6) + 0.0 AS rolling_std_10
  , round(CASE WHEN seq >= 20 THEN avg(close) OVER (PARTITION BY symbol ORDER BY seq ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) END, 6) + 0.0 AS rolling_mean_20
  , round(CASE WHEN seq >= 20 THEN stddev_samp(close) OVER (PARTITION BY symbol ORDER BY seq ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) END, 6) + 0.0 AS rolling_std_20
  , round(CASE WHEN seq >= 50 THEN avg(close) OVER (PARTITION BY symbol ORDER BY seq ROWS BETWEEN 49 PRECEDING AND CURRENT ROW) END, 6) + 0.0 AS rolling_mean_50
  , round(CASE WHEN seq >= 50 THEN stddev_samp(close) OVER (PARTITION BY symbol ORDER BY seq ROWS BETWEEN 49 PRECEDING AND CURRENT ROW) END, 6) + 0.0 AS rolling_std_50
  , round(CASE WHEN seq >= 100 THEN avg(close) OVER (PARTITION BY symbol ORDER BY seq ROWS BETWEEN 99 PRECEDING AND CURRENT ROW) END, 6) + 0.0 AS rolling_mean_100
  , round(CASE WHEN seq >= 100 THEN stddev_samp(close) OVER (PARTITION BY symbol ORDER BY seq ROWS BETWEEN 99 PRECEDING AND CURRENT ROW) END, 6) + 0.0 AS rolling_std_100
  , round(CASE WHEN seq >= 200 THEN avg(close) OVER (PARTITION BY symbol ORDER BY seq ROWS BETWEEN 199 PRECEDING AND CURRENT ROW) END, 6) + 0.0 AS rolling_mean_200
  , round(CASE WHEN seq >= 200 THEN stddev_samp(close) OVER (PARTITION BY symbol ORDER BY seq ROWS BETWEEN 199 PRECEDING AND CURRENT ROW) END, 6) + 0.0 AS rolling_std_200
FROM clean
