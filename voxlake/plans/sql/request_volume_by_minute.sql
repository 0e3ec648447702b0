SELECT to_timestamp(floor(epoch_us(received_at) / 60000000) * 60) AS window_start,
       count(*) AS deliveries, count(DISTINCT request_key) AS distinct_keys,
       max(length(payload))::INTEGER AS max_payload_chars
FROM speech_requests GROUP BY 1
