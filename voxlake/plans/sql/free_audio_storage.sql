WITH used AS (
  SELECT a.file_name, a.size_bytes, greatest(a.modified_at, max(d.requested_at)) AS last_used
  FROM audio_files a LEFT JOIN downloads d ON d.file_name = a.file_name
  GROUP BY a.file_name, a.size_bytes, a.modified_at
), summed AS (
  SELECT *, sum(size_bytes) OVER () AS total,
         sum(size_bytes) OVER (ORDER BY last_used, file_name ROWS UNBOUNDED PRECEDING) AS so_far
  FROM used
)
SELECT file_name, last_used, size_bytes, (total - so_far)::BIGINT AS bytes_left
FROM summed WHERE total - so_far + size_bytes > total // 2
