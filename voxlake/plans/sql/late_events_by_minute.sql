WITH ev AS (
  SELECT folder, file_name, written_at, body, body::JSON AS j
  FROM (SELECT * FROM event_files
        WHERE file_name LIKE '%.json'
          AND (CASE WHEN json_valid(body) THEN json_type(body::JSON) END) = 'OBJECT')
)
SELECT to_timestamp(m * 60) AS window_start, count(*) AS events,
       count(*) FILTER (WHERE lag > 600) AS late_events, max(lag) AS max_lag_seconds
FROM (SELECT floor(trunc((j->>'$.timestamp')::DOUBLE) / 60)::BIGINT AS m,
             epoch_us(written_at) / 1e6 - (j->>'$.timestamp')::DOUBLE AS lag
      FROM ev WHERE (j->>'$.timestamp') IS NOT NULL)
GROUP BY m HAVING count(*) FILTER (WHERE lag > 600) > 0
