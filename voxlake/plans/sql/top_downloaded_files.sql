SELECT (row_number() OVER (ORDER BY t.requests DESC, t.file_name))::INTEGER AS rank, t.file_name,
       t.requests, a.file_name IS NOT NULL AS found, a.size_bytes
FROM (SELECT file_name, count(*) AS requests FROM downloads GROUP BY 1
      ORDER BY requests DESC, file_name LIMIT 10) t
LEFT JOIN audio_files a ON a.file_name = t.file_name
ORDER BY rank
