-- Persistence forecast (next return = last return, 0 when absent) on the validation rows.
WITH clean AS (
  SELECT symbol, ts, open, high, low, close, volume,
         row_number() OVER (PARTITION BY symbol ORDER BY ts, open, high, low, close, volume) AS seq
  FROM bars
  WHERE symbol IS NOT NULL AND ts IS NOT NULL AND isfinite(open) AND isfinite(high)
    AND isfinite(low) AND isfinite(close) AND isfinite(volume)
), labelled AS (
  SELECT symbol, seq, ts, close / nullif(lag(close, 1) OVER w, 0) - 1 AS return_1,
         lead(close, 1) OVER w / nullif(close, 0) - 1 AS target_return
  FROM clean WHERE symbol NOT IN ('SPY', 'QQQ', '^GSPC', 'GSPC', 'SPX', 'IXIC', '^IXIC', 'NASDAQ', 'VIX', '^VIX')
  WINDOW w AS (PARTITION BY symbol ORDER BY seq)
), training AS (
  SELECT * FROM labelled WHERE isfinite(target_return)
), v AS (
  SELECT coalesce(CASE WHEN isfinite(return_1) THEN return_1 END, 0.0) AS pred, target_return AS y
  FROM (SELECT *, row_number() OVER (ORDER BY symbol, seq) > count(*) OVER () - ceil(0.2 * count(*) OVER ()) AS is_validation
        FROM training) WHERE is_validation
), a AS (
  SELECT count(*) AS n, sum((pred - y) * (pred - y)) AS sse, var_pop(y) * count(*) AS sst FROM v
)
SELECT n,
  round(CASE WHEN n = 0 THEN NULL WHEN sst = 0 THEN CASE WHEN sse = 0 THEN 1.0 ELSE 0.0 END ELSE 1 - sse / sst END, 6) + 0.0 AS r2,
  round(CASE WHEN n > 0 THEN sqrt(sse / n) END, 6) + 0.0 AS rmse
FROM a
