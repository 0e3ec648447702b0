SELECT CAST(d.requested_at AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS requests,
       count(a.file_name) AS found, count(*) - count(a.file_name) AS not_found,
       count(a.file_name) / count(*) AS hit_rate
FROM downloads d LEFT JOIN audio_files a ON a.file_name = d.file_name
GROUP BY 1
