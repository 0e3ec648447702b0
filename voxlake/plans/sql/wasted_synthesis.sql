WITH {request_outcomes},
s AS (
  SELECT request_key, count(*) AS attempts,
         coalesce(sum(epoch_us(finished_at) - epoch_us(started_at)), 0) / 1e6 AS seconds,
         coalesce(sum(audio_bytes), 0)::BIGINT AS audio_bytes
  FROM (SELECT DISTINCT ON (request_key, attempt) * FROM synth_results) GROUP BY 1)
SELECT s.request_key,
       CASE WHEN o.request_key IS NULL THEN 'unknown_request' ELSE o.reason END AS cause,
       s.attempts, s.seconds, s.audio_bytes
FROM s LEFT JOIN outcomes o ON o.request_key = s.request_key
WHERE o.request_key IS NULL OR o.reason IN ('bad_payload', 'bad_number', 'empty_text')
