WITH {request_outcomes}
SELECT request_key, epoch_us(finished_at) / 1e6 AS timestamp, text, length(text)::INTEGER AS length,
       client_ip, user_agent, 'POST' AS method, '/api/v1/synthesize' AS endpoint, 'wav' AS output_format,
       'ffmpeg' AS conversion_tool, '1.0.0' AS version,
       CASE WHEN audio_bytes < 1024 THEN audio_bytes::VARCHAR || ' B'
            WHEN audio_bytes < 1048576 THEN round_even(audio_bytes / 1024, 2)::VARCHAR || ' KB'
            ELSE round_even(audio_bytes / 1048576, 2)::VARCHAR || ' MB' END AS file_size,
       ((d // 1000) + CASE WHEN 2 * (d % 1000) > 1000 OR (2 * (d % 1000) = 1000 AND (d // 1000) % 2 = 1)
                           THEN 1 ELSE 0 END) / 1e3 AS processing_time,
       true AS success, 'speech-backend' AS service, 'localhost' AS hostname, 'Linux' AS platform,
       md5('request:' || request_key::VARCHAR) AS request_id
FROM (SELECT *, epoch_us(finished_at) - epoch_us(started_at) AS d FROM outcomes WHERE reason = 'ok')
