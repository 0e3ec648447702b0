WITH ev AS (
  SELECT folder, file_name, written_at, body, body::JSON AS j
  FROM (SELECT * FROM event_files
        WHERE file_name LIKE '%.json'
          AND (CASE WHEN json_valid(body) THEN json_type(body::JSON) END) = 'OBJECT')
)
SELECT md5(body) AS body_md5, min(j->>'$.request_id') AS request_id, count(*) AS copies,
       list_sort(list_distinct(list(folder))) AS folders,
       min(written_at) AS first_written_at, max(written_at) AS last_written_at
FROM ev GROUP BY body HAVING count(*) >= 2
