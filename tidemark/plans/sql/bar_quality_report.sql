-- Stored bars per symbol by the first defect that keeps them out of features.
WITH c AS (
  SELECT *, CASE WHEN ts IS NULL THEN 1
                 WHEN NOT coalesce(isfinite(open) AND isfinite(high) AND isfinite(low) AND isfinite(close), false) THEN 2
                 WHEN NOT coalesce(isfinite(volume), false) THEN 3 ELSE 0 END AS cls
  FROM bars
)
SELECT symbol, count(*) AS rows, count(*) FILTER (cls = 1) AS missing_ts, count(*) FILTER (cls = 2) AS bad_price,
  count(*) FILTER (cls = 3) AS missing_volume, count(*) FILTER (cls = 0) AS clean_rows,
  count(*) FILTER (cls = 0 AND close = 0) AS zero_close, count(*) FILTER (cls = 0 AND high < low) AS inverted
FROM c GROUP BY symbol
