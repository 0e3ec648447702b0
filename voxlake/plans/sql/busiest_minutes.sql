WITH ev AS (
  SELECT folder, file_name, written_at, body, body::JSON AS j
  FROM (SELECT * FROM event_files
        WHERE file_name LIKE '%.json'
          AND (CASE WHEN json_valid(body) THEN json_type(body::JSON) END) = 'OBJECT')
),
m AS (
  SELECT floor(trunc((j->>'$.timestamp')::DOUBLE) / 60)::BIGINT AS m, count(*) AS requests_per_minute,
         avg(TRY_CAST(j->>'$.length' AS INTEGER)) AS avg_text_length,
         sum((j->>'$.processing_time')::DOUBLE::DECIMAL(38,12))::DOUBLE / count((j->>'$.processing_time')::DOUBLE) AS avg_processing_time_sec
  FROM ev WHERE (j->>'$.timestamp') IS NOT NULL GROUP BY 1)
SELECT (row_number() OVER (ORDER BY requests_per_minute DESC, m))::INTEGER AS rank,
       to_timestamp(m * 60) AS window_start, requests_per_minute, avg_text_length, avg_processing_time_sec
FROM m ORDER BY requests_per_minute DESC, m LIMIT 10
