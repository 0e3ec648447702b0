SELECT d.download_id, d.file_name, a.file_name IS NOT NULL AS found,
       CASE WHEN a.file_name IS NOT NULL THEN 200 ELSE 404 END AS status,
       CASE WHEN a.file_name IS NULL THEN NULL
            WHEN suffix(d.file_name, '.wav') THEN 'audio/wav' ELSE 'audio/mpeg' END AS mime_type,
       a.size_bytes
FROM downloads d LEFT JOIN audio_files a ON a.file_name = d.file_name
