WITH ev AS (
  SELECT folder, file_name, written_at, body, body::JSON AS j
  FROM (SELECT * FROM event_files
        WHERE file_name LIKE '%.json'
          AND (CASE WHEN json_valid(body) THEN json_type(body::JSON) END) = 'OBJECT')
),
g AS (
  SELECT folder, ts, ts - lag(ts) OVER w AS gap, lag(ts) OVER w AS prev
  FROM (SELECT folder, (j->>'$.timestamp')::DOUBLE AS ts FROM ev WHERE (j->>'$.timestamp') IS NOT NULL)
  WINDOW w AS (PARTITION BY folder ORDER BY ts))
SELECT folder, count(*) AS events, min(ts) AS first_timestamp, max(ts) AS last_timestamp,
       max(gap) AS max_gap_seconds, arg_min(prev, [-gap, prev]) FILTER (WHERE gap IS NOT NULL) AS gap_start
FROM g GROUP BY folder
