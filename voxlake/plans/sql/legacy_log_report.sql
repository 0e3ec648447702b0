WITH k AS (
  SELECT line_no, line::JSON AS j FROM event_log
  WHERE NOT regexp_matches(line, '^[\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}]*$')),
s AS (
  SELECT count(*)::HUGEINT AS total, coalesce(sum(TRY_CAST(j->>'$.length' AS INTEGER)), 0)::HUGEINT AS ls,
         count(TRY_CAST(j->>'$.length' AS INTEGER))::HUGEINT AS ln
  FROM k),
a AS (
  SELECT total::BIGINT AS total_requests,
         CASE WHEN ln = 0 THEN 0.0 ELSE
           ((100 * ls) // ln + CASE WHEN 2 * ((100 * ls) % ln) > ln
                                     OR (2 * ((100 * ls) % ln) = ln AND ((100 * ls) // ln) % 2 = 1) THEN 1 ELSE 0 END) / 1e2
         END AS avg_text_length
  FROM s),
t AS (SELECT * FROM k ORDER BY line_no DESC LIMIT 10)
SELECT (row_number() OVER (ORDER BY t.line_no))::INTEGER AS position, t.line_no,
       t.j->>'$.request_id' AS request_id, t.j->>'$.text' AS text, (t.j->>'$.timestamp')::DOUBLE AS timestamp,
       a.total_requests, a.avg_text_length
FROM t, a
UNION ALL
SELECT 0, NULL, NULL, NULL, NULL, total_requests, avg_text_length FROM a WHERE total_requests = 0
