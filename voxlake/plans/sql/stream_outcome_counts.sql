WITH {request_outcomes}
SELECT to_timestamp(floor(epoch_us(received_at) / 60000000) * 60) AS window_start, reason, count(*) AS requests
FROM outcomes GROUP BY 1, 2
