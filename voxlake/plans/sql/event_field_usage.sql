WITH ev AS (
  SELECT folder, file_name, written_at, body, body::JSON AS j
  FROM (SELECT * FROM event_files
        WHERE file_name LIKE '%.json'
          AND (CASE WHEN json_valid(body) THEN json_type(body::JSON) END) = 'OBJECT')
)
SELECT folder, layout, field, count(*) AS events,
       count(*) FILTER (WHERE json_type(j, '$."' || field || '"') = 'NULL') AS null_values
FROM (SELECT folder, j, CASE WHEN json_exists(j, '$.service') THEN 'legacy' ELSE 'current' END AS layout,
             unnest(json_keys(j)) AS field FROM ev)
GROUP BY 1, 2, 3
