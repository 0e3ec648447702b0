WITH ev AS (
  SELECT folder, file_name, written_at, body, body::JSON AS j
  FROM (SELECT * FROM event_files
        WHERE file_name LIKE '%.json'
          AND (CASE WHEN json_valid(body) THEN json_type(body::JSON) END) = 'OBJECT')
),
e AS (
  SELECT (j->>'$.timestamp')::DOUBLE AS ts, j->>'$.request_id' AS rid,
         TRY_CAST(j->>'$.length' AS INTEGER) AS len,
         coalesce((j->>'$.speed')::DOUBLE, 1.0) AS speed, coalesce((j->>'$.pitch')::DOUBLE, 1.0) AS pitch,
         coalesce(j->>'$.voice_selection', 'unknown') AS voice,
         coalesce(j->>'$.emotion_selected', 'happy') AS emotion,
         coalesce(j->>'$.language_selected', 'en') AS language
  FROM ev),
t AS (
  SELECT count(*)::HUGEINT AS n, coalesce(sum(len), 0)::HUGEINT AS ls, count(len)::HUGEINT AS ln,
         (coalesce(sum(speed::DECIMAL(18,10)), 0) * 10000000000)::HUGEINT AS ss,
         (coalesce(sum(pitch::DECIMAL(18,10)), 0) * 10000000000)::HUGEINT AS ps
  FROM e)
SELECT n::BIGINT AS total_requests,
       CASE WHEN ln = 0 THEN 0.0 ELSE
         ((100 * ls) // ln + CASE WHEN 2 * ((100 * ls) % ln) > ln
                                   OR (2 * ((100 * ls) % ln) = ln AND ((100 * ls) // ln) % 2 = 1) THEN 1 ELSE 0 END) / 1e2
       END AS avg_text_length,
       CASE WHEN n = 0 THEN NULL ELSE
         ((100 * ss) // (n * 10000000000)
          + CASE WHEN 2 * ((100 * ss) % (n * 10000000000)) > n * 10000000000
                   OR (2 * ((100 * ss) % (n * 10000000000)) = n * 10000000000
                       AND ((100 * ss) // (n * 10000000000)) % 2 = 1) THEN 1 ELSE 0 END) / 1e2
       END AS avg_speed,
       CASE WHEN n = 0 THEN NULL ELSE
         ((100 * ps) // (n * 10000000000)
          + CASE WHEN 2 * ((100 * ps) % (n * 10000000000)) > n * 10000000000
                   OR (2 * ((100 * ps) % (n * 10000000000)) = n * 10000000000
                       AND ((100 * ps) // (n * 10000000000)) % 2 = 1) THEN 1 ELSE 0 END) / 1e2
       END AS avg_pitch,
       (SELECT map_from_entries(list({'k': voice, 'v': c})) FROM (SELECT voice, count(*) AS c FROM e GROUP BY 1)) AS voice_breakdown,
       (SELECT map_from_entries(list({'k': emotion, 'v': c})) FROM (SELECT emotion, count(*) AS c FROM e GROUP BY 1)) AS emotion_breakdown,
       (SELECT map_from_entries(list({'k': language, 'v': c})) FROM (SELECT language, count(*) AS c FROM e GROUP BY 1)) AS language_breakdown,
       (SELECT list(rid ORDER BY coalesce(ts, 0) DESC, rid NULLS LAST)
        FROM (SELECT * FROM e ORDER BY coalesce(ts, 0) DESC, rid NULLS LAST LIMIT 10)) AS recent_request_ids
FROM t
