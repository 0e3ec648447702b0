WITH catalog AS (
  SELECT voice_index, coalesce(voice_id, voice_index::VARCHAR) AS voice_id,
         coalesce(voice_name, 'Voice' || voice_index::VARCHAR) AS voice_name,
         CASE WHEN voice_index % 2 = 0 THEN 'female' ELSE 'male' END AS gender
  FROM system_voices),
asked AS (
  SELECT DISTINCT payload::JSON->>'$.voice' AS requested_voice
  FROM speech_requests
  WHERE (CASE WHEN json_valid(payload) THEN json_type(payload::JSON) END) = 'OBJECT'
    AND json_type(payload::JSON, '$.voice') = 'VARCHAR'
  UNION SELECT 'female'),
hits AS (
  SELECT a.requested_voice, min(c.voice_index) AS voice_index
  FROM asked a JOIN catalog c
    ON contains(lower(c.gender), lower(a.requested_voice)) OR contains(lower(c.voice_name), lower(a.requested_voice))
  GROUP BY 1)
SELECT a.requested_voice, c.voice_index, c.voice_id, c.voice_name, c.gender
FROM asked a LEFT JOIN hits h ON h.requested_voice = a.requested_voice
JOIN catalog c ON c.voice_index = coalesce(h.voice_index, 0)
