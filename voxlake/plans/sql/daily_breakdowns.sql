WITH ev AS (
  SELECT folder, file_name, written_at, body, body::JSON AS j
  FROM (SELECT * FROM event_files
        WHERE file_name LIKE '%.json'
          AND (CASE WHEN json_valid(body) THEN json_type(body::JSON) END) = 'OBJECT')
),
d AS (
  SELECT CAST(to_timestamp((j->>'$.timestamp')::DOUBLE) AT TIME ZONE 'UTC' AS DATE) AS day, j FROM ev)
SELECT day, dimension, value, count(*) AS events FROM (
  SELECT day, 'voice' AS dimension, coalesce(j->>'$.voice_selection', 'unknown') AS value FROM d
  UNION ALL SELECT day, 'emotion', coalesce(j->>'$.emotion_selected', 'happy') FROM d
  UNION ALL SELECT day, 'language', coalesce(j->>'$.language_selected', 'en') FROM d)
GROUP BY 1, 2, 3
