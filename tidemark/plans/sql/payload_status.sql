-- Usable or failed per distinct payload, with the first failing reason and whether it is fatal.
WITH p AS (
  SELECT DISTINCT ON (fetch_id) * FROM quote_payloads ORDER BY fetch_id
), docs AS (
  SELECT fetch_id, symbol, requested_at, CASE WHEN json_valid(body) AND json_type(body::JSON) = 'OBJECT' THEN body::JSON END AS doc FROM p
), c AS (
  SELECT fetch_id, symbol, requested_at,
    CASE WHEN doc IS NULL THEN 'invalid json'
         WHEN (doc->'values') IS NULL OR json_type(doc->'values') = 'NULL' THEN coalesce(nullif(doc->>'message', ''), nullif(doc->>'status', ''), 'unknown response')
         WHEN json_array_length(doc->'values') = 0 THEN 'empty values'
         WHEN list_bool_or([ (CASE WHEN regexp_full_match(trim((x->>'datetime')), '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}([+-]\d{2}:\d{2})?')
     THEN try_strptime(CASE WHEN length(trim((x->>'datetime'))) = 19 THEN trim((x->>'datetime')) || '+00:00' ELSE trim((x->>'datetime')) END, '%Y-%m-%d %H:%M:%S%z') END) IS NULL FOR x IN from_json(doc->'values', '["JSON"]') ]) THEN 'invalid datetime'
    END AS reason,
    json_array_length(doc->'values') AS n
  FROM docs
)
SELECT fetch_id, c.symbol, requested_at, reason IS NULL AS ok, reason,
  (CASE WHEN reason IS NULL THEN n ELSE 0 END)::INTEGER AS n_values,
  reason IS NOT NULL AND NOT coalesce(w.optional, false) AS fatal
FROM c LEFT JOIN (SELECT symbol, bool_or(optional) AS optional FROM watchlist GROUP BY symbol) w ON c.symbol = w.symbol
