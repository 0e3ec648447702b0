WITH a AS (SELECT DISTINCT ON (request_key, attempt) * FROM synth_results),
ok AS (SELECT request_key, max(attempt) AS best_ok FROM a
       WHERE error IS NULL AND finished_at IS NOT NULL GROUP BY 1)
SELECT a.error, count(*) AS attempts, count(DISTINCT a.request_key) AS requests,
       count(DISTINCT CASE WHEN ok.best_ok > a.attempt THEN a.request_key END) AS recovered,
       min(a.started_at) AS first_seen, max(a.started_at) AS last_seen
FROM a LEFT JOIN ok ON ok.request_key = a.request_key
WHERE a.error IS NOT NULL GROUP BY 1
