WITH ev AS (
  SELECT folder, file_name, written_at, body, body::JSON AS j
  FROM (SELECT * FROM event_files
        WHERE file_name LIKE '%.json'
          AND (CASE WHEN json_valid(body) THEN json_type(body::JSON) END) = 'OBJECT')
),
o AS (
  SELECT folder, (j->>'$.timestamp')::DOUBLE AS ts,
         epoch(try_strptime(j->>'$.datetime', '%Y-%m-%d %H:%M:%S'))::BIGINT
           - trunc((j->>'$.timestamp')::DOUBLE)::BIGINT AS d
  FROM ev
  WHERE (j->>'$.timestamp') IS NOT NULL
    AND regexp_matches(j->>'$.datetime', '^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$'))
SELECT folder, (sign(d) * ((abs(d) + 30) // 60))::INTEGER AS offset_minutes, count(*) AS events,
       min(ts) AS first_timestamp
FROM o WHERE d IS NOT NULL GROUP BY 1, 2
