SELECT d.deliveries, coalesce(a.attempts, 0) AS attempts, count(*) AS keys
FROM (SELECT request_key, count(*) AS deliveries FROM speech_requests GROUP BY 1) d
LEFT JOIN (SELECT request_key, count(DISTINCT attempt) AS attempts FROM synth_results GROUP BY 1) a
  ON a.request_key = d.request_key
GROUP BY 1, 2
