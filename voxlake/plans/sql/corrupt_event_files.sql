SELECT folder, file_name, reason, length(body)::INTEGER AS body_chars, written_at
FROM (
  SELECT *, CASE
      WHEN NOT (file_name LIKE '%.json') THEN 'name'
      WHEN regexp_matches(body, '^[\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}]*$') THEN 'empty'
      WHEN NOT json_valid(body) THEN 'unparseable'
      WHEN json_type(body::JSON) <> 'OBJECT' THEN 'not_object'
    END AS reason
  FROM event_files)
WHERE reason IS NOT NULL
