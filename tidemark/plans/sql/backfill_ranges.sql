-- Range the next collection run requests per watched symbol, planned at 2027-01-04 15:20 UTC.
WITH marks AS (SELECT symbol, max(ts) AS last_ts FROM bars WHERE ts IS NOT NULL GROUP BY symbol),
e AS (SELECT date_trunc('hour', TIMESTAMP '2027-01-04 15:20:00') AS end_utc)
SELECT w.symbol, m.last_ts,
  CASE WHEN m.last_ts IS NULL THEN timezone('UTC', e.end_utc - INTERVAL 30 DAY) ELSE m.last_ts - INTERVAL 1 HOUR END AS range_start,
  timezone('UTC', e.end_utc) AS range_end, m.last_ts IS NULL AS is_new
FROM watchlist w CROSS JOIN e LEFT JOIN marks m ON w.symbol = m.symbol
