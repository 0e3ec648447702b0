WITH ev AS (
  SELECT folder, file_name, written_at, body, body::JSON AS j
  FROM (SELECT * FROM event_files
        WHERE file_name LIKE '%.json'
          AND (CASE WHEN json_valid(body) THEN json_type(body::JSON) END) = 'OBJECT')
)
SELECT folder, file_name,
       strftime(timezone('Asia/Kolkata', to_timestamp(t)), '%Y-%m-%d %H:%M:%S') AS local_datetime,
       strftime(timezone('Asia/Kolkata', to_timestamp(t)), '%-I:%M:%S %p') AS time_of_day,
       coalesce(j->>'$.datetime' = strftime(timezone('Asia/Kolkata', to_timestamp(t)), '%Y-%m-%d %H:%M:%S'),
                false) AS matches_stored
FROM (SELECT *, trunc((j->>'$.timestamp')::DOUBLE)::BIGINT AS t FROM ev
      WHERE (j->>'$.timestamp') IS NOT NULL)
