WITH {request_outcomes}
SELECT request_key, status, reason,
       CASE WHEN reason = 'ok' THEN voice END AS voice,
       CASE WHEN reason = 'ok' THEN language END AS language,
       CASE WHEN reason = 'ok' THEN emotion END AS emotion,
       CASE WHEN reason = 'ok' THEN speed END AS speed,
       CASE WHEN reason = 'ok' THEN pitch END AS pitch,
       CASE WHEN reason = 'ok' THEN volume END AS volume,
       CASE WHEN reason = 'ok' THEN text || CASE emotion WHEN 'happy' THEN '! 😊' WHEN 'sad' THEN '... 😢'
                                                         WHEN 'angry' THEN '!! 😠' ELSE '. 😌' END END AS spoken_text,
       CASE WHEN reason = 'ok' THEN audio_bytes END AS audio_bytes,
       CASE WHEN reason = 'ok' THEN '/download/tts_' || substr(sha256('audio:' || request_key::VARCHAR), 1, 8) || '.mp3' END
         AS audio_url
FROM outcomes
