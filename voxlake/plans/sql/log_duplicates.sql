SELECT line_no, previous_line_no, json_extract_string(line, '$.request_id') AS request_id
FROM (SELECT line_no, line, lag(line_no) OVER w AS previous_line_no, lag(line) OVER w AS previous_line
      FROM event_log
      WHERE NOT regexp_matches(line, '^[\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}]*$')
      WINDOW w AS (ORDER BY line_no))
WHERE line = previous_line
