WITH ev AS (
  SELECT folder, file_name, written_at, body, body::JSON AS j
  FROM (SELECT * FROM event_files
        WHERE file_name LIKE '%.json'
          AND (CASE WHEN json_valid(body) THEN json_type(body::JSON) END) = 'OBJECT')
)
SELECT coalesce(j->>'$.language_selected', 'en') AS language, count(*) AS events,
       avg(TRY_CAST(j->>'$.length' AS INTEGER)) AS avg_length,
       min(TRY_CAST(j->>'$.length' AS INTEGER)) AS min_length,
       max(TRY_CAST(j->>'$.length' AS INTEGER)) AS max_length,
       sum((j->>'$.processing_time')::DOUBLE::DECIMAL(38,12))::DOUBLE / count((j->>'$.processing_time')::DOUBLE) AS avg_processing_time
FROM ev GROUP BY 1
