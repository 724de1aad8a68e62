-- Latest stored time per symbol and its count of timed rows.
SELECT symbol, max(ts) AS last_ts, count(*) AS rows FROM bars WHERE ts IS NOT NULL GROUP BY symbol
