WITH ev AS (
  SELECT folder, file_name, written_at, body, body::JSON AS j
  FROM (SELECT * FROM event_files
        WHERE file_name LIKE '%.json'
          AND (CASE WHEN json_valid(body) THEN json_type(body::JSON) END) = 'OBJECT')
)
SELECT to_timestamp(floor((j->>'$.timestamp')::DOUBLE / 3600) * 3600) AS hour,
       coalesce(j->>'$.language_selected', 'en') AS language,
       coalesce(j->>'$.emotion_selected', 'happy') AS emotion,
       count(*) AS events,
       coalesce(sum(TRY_CAST(j->>'$.length' AS INTEGER)), 0)::BIGINT AS characters
FROM ev WHERE (j->>'$.timestamp') IS NOT NULL
GROUP BY 1, 2, 3
