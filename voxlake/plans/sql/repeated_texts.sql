WITH ev AS (
  SELECT folder, file_name, written_at, body, body::JSON AS j
  FROM (SELECT * FROM event_files
        WHERE file_name LIKE '%.json'
          AND (CASE WHEN json_valid(body) THEN json_type(body::JSON) END) = 'OBJECT')
)
SELECT j->>'$.text' AS text, count(*) AS events,
       list_sort(list_distinct(list(j->>'$.language_selected'))) AS languages,
       min((j->>'$.timestamp')::DOUBLE) AS first_timestamp,
       max((j->>'$.timestamp')::DOUBLE) AS last_timestamp,
       length(j->>'$.text')::INTEGER AS characters
FROM ev WHERE (j->>'$.text') IS NOT NULL
GROUP BY 1 HAVING count(*) >= 2
