-- Decoded incoming bars later than their symbol's stored mark, or of a never stored symbol.
WITH p AS (
  SELECT DISTINCT ON (fetch_id) * FROM quote_payloads ORDER BY fetch_id
), docs AS (
  SELECT fetch_id, symbol, requested_at, CASE WHEN json_valid(body) AND json_type(body::JSON) = 'OBJECT' THEN body::JSON END AS doc FROM p
), el AS (
  SELECT fetch_id, symbol, unnest(range(1, CAST(json_array_length(doc->'values') AS BIGINT) + 1)) AS position, doc
  FROM docs WHERE doc IS NOT NULL AND json_type(doc->'values') = 'ARRAY'
), v AS (
  SELECT fetch_id, position::INTEGER AS position, symbol, doc->'values'->(position - 1)::INTEGER AS e FROM el
), d AS (
  SELECT fetch_id, position, symbol, CASE WHEN regexp_full_match(trim((e->>'datetime')), '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}([+-]\d{2}:\d{2})?')
     THEN try_strptime(CASE WHEN length(trim((e->>'datetime'))) = 19 THEN trim((e->>'datetime')) || '+00:00' ELSE trim((e->>'datetime')) END, '%Y-%m-%d %H:%M:%S%z') END AS ts,
    CASE WHEN isfinite(try_cast(trim(e->>'open') AS DOUBLE)) THEN try_cast(trim(e->>'open') AS DOUBLE) END AS open,
    CASE WHEN isfinite(try_cast(trim(e->>'high') AS DOUBLE)) THEN try_cast(trim(e->>'high') AS DOUBLE) END AS high,
    CASE WHEN isfinite(try_cast(trim(e->>'low') AS DOUBLE)) THEN try_cast(trim(e->>'low') AS DOUBLE) END AS low,
    CASE WHEN isfinite(try_cast(trim(e->>'close') AS DOUBLE)) THEN try_cast(trim(e->>'close') AS DOUBLE) END AS close,
    CASE WHEN isfinite(try_cast(trim(e->>'volume') AS DOUBLE)) THEN try_cast(trim(e->>'volume') AS DOUBLE) END AS volume
  FROM v
), marks AS (SELECT symbol, max(ts) AS mark FROM bars WHERE ts IS NOT NULL GROUP BY symbol)
SELECT fetch_id, position, d.symbol, ts, open, high, low, close, volume
FROM d LEFT JOIN marks m ON d.symbol = m.symbol
WHERE ts IS NOT NULL AND open IS NOT NULL AND high IS NOT NULL AND low IS NOT NULL AND close IS NOT NULL
  AND (m.mark IS NULL OR d.ts > m.mark)
