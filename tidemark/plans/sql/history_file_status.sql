-- Every history file, its symbol and whether combining reads it.
WITH l AS (SELECT DISTINCT ON (file_name, line_no) * FROM history_lines ORDER BY file_name, line_no),
f AS (
  SELECT file_name, max(line) FILTER (line_no = 1) AS header, count(*) FILTER (line_no > 1) AS data FROM l GROUP BY file_name
), s AS (
  SELECT file_name, header, data,
    CASE WHEN NOT suffix(file_name, '.csv') THEN 'not csv'
         WHEN file_name IN ('combined_stock_data.csv', 'combined_stock_data_prepared.csv') THEN 'derived'
         WHEN NOT coalesce(list_contains(string_split(header, ','), 'Datetime'), false) THEN 'no datetime'
         ELSE 'read' END AS status
  FROM f
)
SELECT file_name, CASE WHEN status = 'read' THEN left(file_name, length(file_name) - 4) END AS symbol, status,
  CASE WHEN status = 'read' THEN data ELSE 0 END AS data_lines
FROM s
