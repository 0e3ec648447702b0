WITH ev AS (
  SELECT folder, file_name, written_at, body, body::JSON AS j
  FROM (SELECT * FROM event_files
        WHERE file_name LIKE '%.json'
          AND (CASE WHEN json_valid(body) THEN json_type(body::JSON) END) = 'OBJECT')
)
SELECT to_timestamp(m * 60) AS window_start, to_timestamp(m * 60 + 60) AS window_end,
       count(*) AS requests_per_minute, avg(len) AS avg_text_length,
       max(len) AS max_text_length, min(len) AS min_text_length,
       sum(pt::DECIMAL(38,12))::DOUBLE / count(pt) AS avg_processing_time_sec
FROM (SELECT floor(trunc((j->>'$.timestamp')::DOUBLE) / 60)::BIGINT AS m,
             TRY_CAST(j->>'$.length' AS INTEGER) AS len,
             (j->>'$.processing_time')::DOUBLE AS pt
      FROM ev WHERE (j->>'$.timestamp') IS NOT NULL)
GROUP BY m
