-- Distinct stored symbols with their least and greatest non-null time.
SELECT symbol, min(ts) AS first_ts, max(ts) AS last_ts FROM bars WHERE symbol IS NOT NULL GROUP BY symbol
