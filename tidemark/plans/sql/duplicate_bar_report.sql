-- Bar times stored more than once per symbol and the number of distinct value tuples.
SELECT symbol, ts, count(*) AS copies, count(DISTINCT (open, high, low, close, volume)) AS variants,
  min(loaded_at) AS first_loaded, max(loaded_at) AS last_loaded
FROM bars WHERE ts IS NOT NULL GROUP BY symbol, ts HAVING count(*) >= 2
