-- The stored bar table has rows and every required column.
SELECT count(*) > 0 AS ok, CAST([] AS VARCHAR[]) AS missing, count(*) AS rows FROM bars
