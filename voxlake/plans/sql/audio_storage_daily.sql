SELECT CAST(modified_at AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS files,
       sum(size_bytes)::BIGINT AS total_bytes,
       count(*) FILTER (WHERE size_bytes <= 100) AS invalid_files,
       count(*) FILTER (WHERE suffix(file_name, '.wav')) AS wav_files,
       max(size_bytes) AS largest_bytes
FROM audio_files GROUP BY 1
