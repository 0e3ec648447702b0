WITH ev AS (
  SELECT folder, file_name, written_at, body, body::JSON AS j
  FROM (SELECT * FROM event_files
        WHERE file_name LIKE '%.json'
          AND (CASE WHEN json_valid(body) THEN json_type(body::JSON) END) = 'OBJECT')
),
e AS (
  SELECT folder, file_name, coalesce(j->>'$.language_selected', 'en') AS language,
         (j->>'$.processing_time')::DOUBLE AS processing_time
  FROM ev WHERE (j->>'$.processing_time') IS NOT NULL),
s AS (SELECT language, avg(processing_time) AS mean, stddev_pop(processing_time) AS sd FROM e GROUP BY 1)
SELECT e.folder, e.file_name, e.language, e.processing_time, (e.processing_time - s.mean) / s.sd AS zscore
FROM e JOIN s USING (language)
WHERE s.sd > 0 AND e.processing_time - s.mean > 3 * s.sd
