WITH firsts AS (
  SELECT request_key, payload
  FROM (SELECT request_key, payload,
               row_number() OVER (PARTITION BY request_key ORDER BY received_at, payload NULLS LAST) AS rn
        FROM speech_requests)
  WHERE rn = 1),
t AS (
  SELECT request_key,
         CASE WHEN (CASE WHEN json_valid(payload) THEN json_type(payload::JSON) END) = 'OBJECT'
                   AND json_type(payload::JSON, '$.text') = 'VARCHAR'
              THEN payload::JSON->>'$.text' END AS text
  FROM firsts),
s AS (
  SELECT request_key,
         regexp_replace(text, '^[\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}]+|[\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}]+$', '', 'g') AS trimmed_text
  FROM t)
SELECT request_key, trimmed_text, coalesce(length(trimmed_text) > 0, false) AS accepted,
       coalesce(length(trimmed_text) > 0 AND length(trimmed_text) <= 500, false) AS accepted_legacy,
       CASE WHEN NOT coalesce(length(trimmed_text) > 0, false) THEN 'blank'
            WHEN length(trimmed_text) > 500 THEN 'too_long' END AS reason
FROM s
