WITH ev AS (
  SELECT folder, file_name, written_at, body, body::JSON AS j
  FROM (SELECT * FROM event_files
        WHERE file_name LIKE '%.json'
          AND (CASE WHEN json_valid(body) THEN json_type(body::JSON) END) = 'OBJECT')
)
SELECT CAST(to_timestamp((j->>'$.timestamp')::DOUBLE) AT TIME ZONE 'UTC' AS DATE) AS event_date,
       count(*) AS events, count(DISTINCT j->>'$.request_id') AS distinct_request_ids,
       coalesce(sum(strlen(j->>'$.text')), 0)::BIGINT AS bytes_of_text
FROM ev GROUP BY 1
