WITH p AS (
  SELECT received_at,
         CASE WHEN (CASE WHEN json_valid(payload) THEN json_type(payload::JSON) END) = 'OBJECT'
              THEN payload::JSON END AS j
  FROM speech_requests),
f AS (
  SELECT received_at, '' AS field, 'not_object' AS json_type FROM p WHERE j IS NULL
  UNION ALL
  SELECT received_at, field,
         CASE json_type(j, '$."' || replace(field, '"', '\"') || '"')
              WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'NULL' THEN 'null'
              WHEN 'OBJECT' THEN 'object' WHEN 'ARRAY' THEN 'array' ELSE 'number' END
  FROM (SELECT received_at, j, unnest(json_keys(j)) AS field FROM p WHERE j IS NOT NULL))
SELECT field, json_type, count(*) AS rows, min(received_at) AS first_seen, max(received_at) AS last_seen
FROM f GROUP BY 1, 2
