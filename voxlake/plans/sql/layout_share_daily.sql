WITH ev AS (
  SELECT folder, file_name, written_at, body, body::JSON AS j
  FROM (SELECT * FROM event_files
        WHERE file_name LIKE '%.json'
          AND (CASE WHEN json_valid(body) THEN json_type(body::JSON) END) = 'OBJECT')
)
SELECT CAST(to_timestamp((j->>'$.timestamp')::DOUBLE) AT TIME ZONE 'UTC' AS DATE) AS day,
       CASE WHEN json_exists(j, '$.service') THEN 'legacy' ELSE 'current' END AS layout,
       j->>'$.voice_provider' AS voice_provider, count(*) AS events
FROM ev GROUP BY 1, 2, 3
