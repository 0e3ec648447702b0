WITH a AS (SELECT DISTINCT ON (request_key, attempt) * FROM synth_results)
SELECT to_timestamp(floor(epoch_us(started_at) / 3600000000) * 3600) AS hour,
       count(*) AS attempts, count(error) AS failed_attempts,
       count(*) FILTER (WHERE finished_at IS NULL) AS unfinished_attempts,
       count(DISTINCT request_key) AS requests, count(error) / count(*) AS failure_share
FROM a GROUP BY 1
