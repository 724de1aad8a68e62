-- Stored, clean and late rows and distinct symbols per UTC day.
SELECT CAST(ts AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS rows,
  count(*) FILTER (symbol IS NOT NULL AND isfinite(open) AND isfinite(high) AND isfinite(low) AND isfinite(close) AND isfinite(volume)) AS clean_rows,
  count(DISTINCT symbol) AS symbols,
  count(*) FILTER (epoch_us(loaded_at) - epoch_us(ts) > 86400000000) AS late_rows
FROM bars WHERE ts IS NOT NULL GROUP BY 1
