SELECT file_name,
       CASE WHEN contains(file_name, '.') THEN regexp_extract(file_name, '^(.*)\.[^.]*$', 1) ELSE file_name END AS stem,
       CASE WHEN contains(file_name, '.') THEN regexp_extract(file_name, '\.([^.]*)$', 1) ELSE '' END AS extension,
       size_bytes, size_bytes > 100 AS valid,
       CASE WHEN size_bytes < 1024 THEN size_bytes::VARCHAR || ' B'
            WHEN size_bytes < 1048576 THEN round_even(size_bytes / 1024, 2)::VARCHAR || ' KB'
            ELSE round_even(size_bytes / 1048576, 2)::VARCHAR || ' MB' END AS size_label,
       CASE WHEN suffix(file_name, '.wav') THEN 'audio/wav' ELSE 'audio/mpeg' END AS mime_type,
       CASE WHEN head[1:3] = '\x49\x44\x33'::BLOB OR head[1:2] = '\xFF\xFB'::BLOB THEN 'mp3'
            WHEN head[1:4] = 'RIFF'::BLOB AND head[9:12] = 'WAVE'::BLOB THEN 'wav'
            WHEN head[1:4] = 'FORM'::BLOB THEN 'aiff'
            ELSE 'unknown' END AS format
FROM audio_files
