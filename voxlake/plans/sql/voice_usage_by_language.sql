WITH {request_outcomes},
catalog AS (
  SELECT voice_index, coalesce(voice_id, voice_index::VARCHAR) AS voice_id,
         coalesce(voice_name, 'Voice' || voice_index::VARCHAR) AS voice_name,
         CASE WHEN voice_index % 2 = 0 THEN 'female' ELSE 'male' END AS gender
  FROM system_voices),
per AS (SELECT language, voice, count(*) AS requests FROM outcomes WHERE reason = 'ok' GROUP BY 1, 2),
hits AS (
  SELECT p.voice, min(c.voice_index) AS voice_index
  FROM (SELECT DISTINCT voice FROM per) p JOIN catalog c
    ON contains(lower(c.gender), lower(p.voice)) OR contains(lower(c.voice_name), lower(p.voice))
  GROUP BY 1)
SELECT per.language, per.voice AS requested_voice, c.voice_index, c.voice_name, c.gender, per.requests
FROM per LEFT JOIN hits h ON h.voice = per.voice
JOIN catalog c ON c.voice_index = coalesce(h.voice_index, 0)
