WITH {request_outcomes}
SELECT request_key, received_at, deliveries, length(text)::INTEGER AS text_chars
FROM outcomes
WHERE reason NOT IN ('bad_payload', 'bad_number', 'empty_text')
  AND request_key NOT IN (SELECT request_key FROM synth_results)
