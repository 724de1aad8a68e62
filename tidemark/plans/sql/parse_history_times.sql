-- UTC instants of the Datetime field of every data line of the files that are read.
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
), d AS (
  SELECT l.file_name, l.line_no,
    string_split(l.line, ',')[list_position(string_split(s.header, ','), 'Datetime')] AS datetime_text
  FROM l JOIN s ON l.file_name = s.file_name WHERE s.status = 'read' AND l.line_no > 1
)
SELECT file_name, line_no, datetime_text, CASE WHEN regexp_full_match(trim(datetime_text), '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}([+-]\d{2}:\d{2})?')
     THEN try_strptime(CASE WHEN length(trim(datetime_text)) = 19 THEN trim(datetime_text) || '+00:00' ELSE trim(datetime_text) END, '%Y-%m-%d %H:%M:%S%z') END AS ts FROM d
