WITH lines AS (
  SELECT unnest(regexp_split_to_array(body, '\r\n|\r|\n')) AS line FROM event_files),
docs AS (
  SELECT CASE WHEN json_valid(line) THEN line::JSON END AS j FROM lines
  WHERE NOT regexp_matches(line, '^[\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}]*$')),
r AS (
  SELECT CASE WHEN json_type(j) = 'OBJECT' THEN j END AS o FROM docs
  WHERE j IS NULL OR json_type(j) <> 'ARRAY'
  UNION ALL
  SELECT CASE WHEN json_type(e) = 'OBJECT' THEN e END
  FROM (SELECT unnest(json_extract(j, '$[*]')) AS e FROM docs WHERE json_type(j) = 'ARRAY'))
SELECT (TRY_CAST(o->>'$.length' AS INTEGER) // 50)::INTEGER AS length_bucket, count(*) AS count
FROM r GROUP BY 1 ORDER BY 1 NULLS FIRST
