WITH ev AS (
  SELECT folder, file_name, written_at, body, body::JSON AS j
  FROM (SELECT * FROM event_files
        WHERE file_name LIKE '%.json'
          AND (CASE WHEN json_valid(body) THEN json_type(body::JSON) END) = 'OBJECT')
),
f AS (
  SELECT folder, count(*) AS n,
         sum(TRY_CAST(j->>'$.length' AS INTEGER))::HUGEINT AS len_sum,
         count(TRY_CAST(j->>'$.length' AS INTEGER))::HUGEINT AS len_n,
         (sum(coalesce((j->>'$.speed')::DOUBLE, 1.0)::DECIMAL(18,10)) * 10000000000)::HUGEINT AS speed_sum,
         sum((j->>'$.processing_time')::DOUBLE::DECIMAL(38,12))::DOUBLE / count((j->>'$.processing_time')::DOUBLE) AS avg_processing_time,
         count(*) FILTER (WHERE json_exists(j, '$.service')) AS legacy_events,
         max((j->>'$.timestamp')::DOUBLE) AS newest_timestamp
  FROM ev GROUP BY folder),
q AS (
  SELECT *, (100 * len_sum) // len_n AS lq, (100 * len_sum) % len_n AS lr,
         (100 * speed_sum) // (n * 10000000000) AS sq, (100 * speed_sum) % (n * 10000000000) AS sr
  FROM f)
SELECT folder, n AS total_requests,
       CASE WHEN len_n = 0 THEN 0.0
            ELSE (lq + CASE WHEN 2 * lr > len_n OR (2 * lr = len_n AND lq % 2 = 1) THEN 1 ELSE 0 END) / 1e2 END
         AS avg_text_length,
       (sq + CASE WHEN 2 * sr > n * 10000000000 OR (2 * sr = n * 10000000000 AND sq % 2 = 1) THEN 1 ELSE 0 END) / 1e2
         AS avg_speed,
       avg_processing_time, legacy_events, newest_timestamp
FROM q
