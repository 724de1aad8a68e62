-- Stored instants as Europe/Berlin wall time with the offset in force.
WITH d AS (SELECT DISTINCT symbol, ts FROM bars WHERE ts IS NOT NULL),
o AS (
  SELECT symbol, ts, year(ts AT TIME ZONE 'UTC') AS y FROM d
), r AS (
  SELECT symbol, ts,
    CASE WHEN ts >= make_timestamptz(y, 3, 31 - ((5 * y // 4 + 4) % 7), 1, 0, 0, 'UTC')
          AND ts < make_timestamptz(y, 10, 31 - ((5 * y // 4 + 1) % 7), 1, 0, 0, 'UTC') THEN 2 ELSE 1 END AS h
  FROM o
)
SELECT symbol, ts,
  strftime((ts AT TIME ZONE 'UTC') + to_hours(h), '%Y-%m-%d %H:%M:%S') || '+0' || h || ':00' AS local_time
FROM r
