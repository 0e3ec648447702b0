WITH ev AS (
  SELECT folder, file_name, written_at, body, body::JSON AS j
  FROM (SELECT * FROM event_files
        WHERE file_name LIKE '%.json'
          AND (CASE WHEN json_valid(body) THEN json_type(body::JSON) END) = 'OBJECT')
),
words AS (
  SELECT word, count(*) AS frequency
  FROM (SELECT unnest(string_split(lower(j->>'$.text'), ' ')) AS word FROM ev
        WHERE (j->>'$.text') IS NOT NULL)
  WHERE regexp_matches(word, '^[a-z]{3,}(\r\n|[\n\r\x{85}\x{2028}\x{2029}])?$')
  GROUP BY word)
SELECT (row_number() OVER (ORDER BY frequency DESC, word))::INTEGER AS rank, word, frequency
FROM words ORDER BY frequency DESC, word LIMIT 10
