WITH {request_outcomes}
SELECT (length(text) // 50)::INTEGER AS length_bucket, count(*) AS requests,
       sum(epoch_us(finished_at) - epoch_us(started_at))::DOUBLE / count(*) / 1e6 AS avg_seconds,
       max(epoch_us(finished_at) - epoch_us(started_at)) / 1e6 AS max_seconds
FROM outcomes WHERE reason = 'ok' GROUP BY 1
