WITH ev AS (
  SELECT folder, file_name, written_at, body, body::JSON AS j
  FROM (SELECT * FROM event_files
        WHERE file_name LIKE '%.json'
          AND (CASE WHEN json_valid(body) THEN json_type(body::JSON) END) = 'OBJECT')
),
w AS (
  SELECT language, word, count(*) AS frequency
  FROM (SELECT coalesce(j->>'$.language_selected', 'en') AS language,
               unnest(string_split(lower(j->>'$.text'), ' ')) AS word
        FROM ev WHERE (j->>'$.text') IS NOT NULL)
  WHERE regexp_matches(word, '^[a-z]{3,}(\r\n|[\n\r\x{85}\x{2028}\x{2029}])?$')
  GROUP BY 1, 2)
SELECT language, rank, word, frequency
FROM (SELECT *, (row_number() OVER (PARTITION BY language ORDER BY frequency DESC, word))::INTEGER AS rank FROM w)
WHERE rank <= 5
