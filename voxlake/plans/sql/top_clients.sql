SELECT (row_number() OVER (ORDER BY requests DESC, client_ip))::INTEGER AS rank, *
FROM (SELECT client_ip, count(*) AS requests, count(DISTINCT request_key) AS distinct_keys,
             min(received_at) AS first_seen, max(received_at) AS last_seen
      FROM speech_requests WHERE client_ip IS NOT NULL GROUP BY 1)
ORDER BY requests DESC, client_ip LIMIT 20
