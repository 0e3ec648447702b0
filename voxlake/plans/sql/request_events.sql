WITH {request_outcomes}
SELECT request_key, epoch_us(finished_at) / 1e6 AS timestamp,
       strftime(timezone('Asia/Kolkata', finished_at), '%Y-%m-%d %H:%M:%S') AS datetime,
       md5('request:' || request_key::VARCHAR) AS request_id, text, length(text)::INTEGER AS length,
       'tts_' || substr(sha256('audio:' || request_key::VARCHAR), 1, 8) AS filename,
       CASE WHEN audio_bytes < 1024 THEN audio_bytes::VARCHAR || ' B'
            WHEN audio_bytes < 1048576 THEN round_even(audio_bytes / 1024, 2)::VARCHAR || ' KB'
            ELSE round_even(audio_bytes / 1048576, 2)::VARCHAR || ' MB' END AS file_size,
       'Google TTS (gTTS)' AS voice_provider, voice AS voice_selection, language AS language_selected,
       emotion AS emotion_selected, speed, pitch, volume,
       ((d // 1000) + CASE WHEN 2 * (d % 1000) > 1000 OR (2 * (d % 1000) = 1000 AND (d // 1000) % 2 = 1)
                           THEN 1 ELSE 0 END) / 1e3 AS processing_time,
       true AS success
FROM (SELECT *, epoch_us(finished_at) - epoch_us(started_at) AS d FROM outcomes WHERE reason = 'ok')
