WITH ev AS (
  SELECT folder, file_name, written_at, body, body::JSON AS j
  FROM (SELECT * FROM event_files
        WHERE file_name LIKE '%.json'
          AND (CASE WHEN json_valid(body) THEN json_type(body::JSON) END) = 'OBJECT')
),
e AS (
  SELECT (j->>'$.timestamp')::DOUBLE AS ts, j->>'$.request_id' AS rid, j->>'$.text' AS text,
         j->>'$.voice_selection' AS v, j->>'$.language_selected' AS l, j->>'$.emotion_selected' AS m,
         j->>'$.file_size' AS file_size
  FROM ev),
o AS (
  SELECT *, row_number() OVER (ORDER BY coalesce(ts, 0) DESC, rid NULLS LAST) AS pos,
         count(*) OVER () AS total
  FROM e)
SELECT (total - pos + 1)::BIGINT AS entry_no, rid AS request_id,
       CASE WHEN length(text) > 50 THEN substr(text, 1, 50) || '...' ELSE text END AS preview,
       CASE WHEN v IS NULL OR v = '' THEN 'N/A' ELSE v END AS voice,
       CASE WHEN l IS NULL OR l = '' THEN 'N/A' ELSE l END AS language,
       CASE WHEN m IS NULL OR m = '' THEN 'N/A' ELSE m END AS emotion,
       file_size AS size,
       (SELECT make_timestamp(floor(ts * 1e6)::BIGINT) FROM o WHERE pos = 1) AS last_request_time
FROM o WHERE pos <= 5
