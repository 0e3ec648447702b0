WITH ev AS (
  SELECT folder, file_name, written_at, body, body::JSON AS j
  FROM (SELECT * FROM event_files
        WHERE file_name LIKE '%.json'
          AND (CASE WHEN json_valid(body) THEN json_type(body::JSON) END) = 'OBJECT')
)
SELECT folder, to_timestamp(m * 60) AS window_start, count(*) AS events, sum(pt::DECIMAL(38,12))::DOUBLE / count(pt) AS avg_processing_time
FROM (SELECT folder, floor(trunc((j->>'$.timestamp')::DOUBLE) / 60)::BIGINT AS m,
             (j->>'$.processing_time')::DOUBLE AS pt
      FROM ev WHERE (j->>'$.timestamp') IS NOT NULL)
GROUP BY 1, 2
