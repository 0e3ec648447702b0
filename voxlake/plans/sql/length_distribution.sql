WITH ev AS (
  SELECT folder, file_name, written_at, body, body::JSON AS j
  FROM (SELECT * FROM event_files
        WHERE file_name LIKE '%.json'
          AND (CASE WHEN json_valid(body) THEN json_type(body::JSON) END) = 'OBJECT')
)
SELECT (TRY_CAST(j->>'$.length' AS INTEGER) // 50)::INTEGER AS length_bucket, count(*) AS count
FROM ev GROUP BY 1 ORDER BY 1 NULLS FIRST
