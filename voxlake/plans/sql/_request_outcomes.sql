firsts AS (
  SELECT request_key, received_at, payload, client_ip, user_agent, deliveries
  FROM (SELECT request_key, received_at, payload, client_ip, user_agent,
               count(*) OVER (PARTITION BY request_key) AS deliveries,
               row_number() OVER (PARTITION BY request_key ORDER BY received_at, payload NULLS LAST) AS rn
        FROM speech_requests)
  WHERE rn = 1),
p AS (
  SELECT request_key, received_at, client_ip, user_agent, deliveries,
         (CASE WHEN json_valid(payload) THEN json_type(payload::JSON) END) = 'OBJECT' AS is_object,
         CASE WHEN json_valid(payload) THEN payload::JSON END AS j
  FROM firsts),
f AS (
  SELECT request_key, received_at, client_ip, user_agent, deliveries, is_object, j,
         json_type(j, '$.text') AS t_text, json_type(j, '$.voice') AS t_voice,
         json_type(j, '$.language') AS t_language, json_type(j, '$.emotion') AS t_emotion,
         json_type(j, '$.speed') AS t_speed, json_type(j, '$.pitch') AS t_pitch, json_type(j, '$.volume') AS t_volume,
         regexp_replace(j->>'$.speed', '^[\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}]+|[\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}]+$', '', 'g') AS s_speed,
         regexp_replace(j->>'$.pitch', '^[\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}]+|[\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}]+$', '', 'g') AS s_pitch,
         regexp_replace(j->>'$.volume', '^[\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}]+|[\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}]+$', '', 'g') AS s_volume
  FROM p),
n AS (
  SELECT *,
         CASE WHEN t_speed IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN (j->>'$.speed')::DOUBLE
              WHEN t_speed = 'VARCHAR' AND regexp_matches(s_speed, '^[+-]?(((\d(_?\d)*)?\.\d(_?\d)*|\d(_?\d)*\.?)([eE][+-]?\d(_?\d)*)?|(?i:inf|infinity|nan))$')
                THEN replace(s_speed, '_', '')::DOUBLE END AS speed_v,
         CASE WHEN t_pitch IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN (j->>'$.pitch')::DOUBLE
              WHEN t_pitch = 'VARCHAR' AND regexp_matches(s_pitch, '^[+-]?(((\d(_?\d)*)?\.\d(_?\d)*|\d(_?\d)*\.?)([eE][+-]?\d(_?\d)*)?|(?i:inf|infinity|nan))$')
                THEN replace(s_pitch, '_', '')::DOUBLE END AS pitch_v,
         CASE WHEN t_volume IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN trunc((j->>'$.volume')::DOUBLE)
              WHEN t_volume = 'VARCHAR' AND regexp_matches(s_volume, '^[+-]?\d(_?\d)*$')
                THEN replace(s_volume, '_', '')::DOUBLE END AS volume_v,
         CASE WHEN t_text IS NULL OR t_text = 'NULL' THEN '' WHEN t_text = 'VARCHAR' THEN j->>'$.text'
              ELSE (j->'$.text')::VARCHAR END AS text
  FROM f),
v AS (
  SELECT *,
         CASE WHEN NOT coalesce(is_object, false) THEN 'bad_payload'
              WHEN (t_speed IS NOT NULL AND t_speed <> 'NULL' AND speed_v IS NULL)
                OR (t_pitch IS NOT NULL AND t_pitch <> 'NULL' AND pitch_v IS NULL)
                OR (t_volume IS NOT NULL AND t_volume <> 'NULL' AND volume_v IS NULL) THEN 'bad_number'
              WHEN text = '' THEN 'empty_text' END AS validation
  FROM n),
a AS (SELECT DISTINCT ON (request_key) * FROM synth_results ORDER BY request_key, attempt DESC),
o AS (
  SELECT v.*, a.attempt, a.started_at, a.finished_at, a.audio_bytes, a.error,
         coalesce(v.validation,
                  CASE WHEN a.attempt IS NULL OR a.error IS NOT NULL OR a.finished_at IS NULL THEN 'synthesis_failed'
                       WHEN a.audio_bytes IS NULL OR a.audio_bytes <= 100 THEN 'no_audio'
                       ELSE 'ok' END) AS reason,
         CASE WHEN t_emotion = 'VARCHAR' AND j->>'$.emotion' IN ('happy', 'sad', 'angry', 'calm')
              THEN j->>'$.emotion' ELSE 'happy' END AS emotion
  FROM v LEFT JOIN a ON a.request_key = v.request_key),
outcomes AS (
  SELECT request_key, received_at, client_ip, user_agent, deliveries, text, reason,
         CASE reason WHEN 'empty_text' THEN 400 WHEN 'ok' THEN 200 ELSE 500 END AS status,
         CASE WHEN t_voice IS NULL OR t_voice = 'NULL' THEN 'female'
              WHEN t_voice = 'VARCHAR' THEN j->>'$.voice' ELSE (j->'$.voice')::VARCHAR END AS voice,
         CASE WHEN t_language IS NULL OR t_language = 'NULL' THEN 'en'
              WHEN t_language = 'VARCHAR' THEN j->>'$.language' ELSE (j->'$.language')::VARCHAR END AS language,
         emotion,
         greatest(0.5, least(2.0, coalesce(speed_v, 1.0))) AS speed,
         greatest(0.5, least(2.0, coalesce(pitch_v, 1.0))) AS pitch,
         greatest(0, least(100, coalesce(volume_v, 100)))::INTEGER AS volume,
         attempt, started_at, finished_at, audio_bytes, error
  FROM o)
