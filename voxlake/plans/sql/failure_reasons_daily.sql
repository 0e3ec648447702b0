WITH {request_outcomes},
c AS (SELECT CAST(received_at AT TIME ZONE 'UTC' AS DATE) AS day, reason, count(*) AS requests
      FROM outcomes GROUP BY 1, 2)
SELECT day, reason, requests, requests / sum(requests) OVER (PARTITION BY day) AS share FROM c
