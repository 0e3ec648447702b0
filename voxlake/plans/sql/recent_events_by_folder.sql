WITH ev AS (
  SELECT folder, file_name, written_at, body, body::JSON AS j
  FROM (SELECT * FROM event_files
        WHERE file_name LIKE '%.json'
          AND (CASE WHEN json_valid(body) THEN json_type(body::JSON) END) = 'OBJECT')
)
SELECT folder, rank, request_id, timestamp,
       CASE WHEN length(text) > 50 THEN substr(text, 1, 50) || '...' ELSE text END AS preview
FROM (SELECT folder, j->>'$.request_id' AS request_id, (j->>'$.timestamp')::DOUBLE AS timestamp,
             j->>'$.text' AS text,
             (row_number() OVER (PARTITION BY folder
                                 ORDER BY coalesce((j->>'$.timestamp')::DOUBLE, 0) DESC,
                                          j->>'$.request_id' NULLS LAST))::INTEGER AS rank
      FROM ev)
WHERE rank <= 10
