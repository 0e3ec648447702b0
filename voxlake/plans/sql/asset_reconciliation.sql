WITH ev AS (
  SELECT folder, file_name, written_at, body, body::JSON AS j
  FROM (SELECT * FROM event_files
        WHERE file_name LIKE '%.json'
          AND (CASE WHEN json_valid(body) THEN json_type(body::JSON) END) = 'OBJECT')
),
e AS (SELECT j->>'$.filename' AS stem, count(*) AS events FROM ev WHERE (j->>'$.filename') IS NOT NULL GROUP BY 1),
a AS (SELECT CASE WHEN contains(file_name, '.') THEN regexp_extract(file_name, '^(.*)\.[^.]*$', 1) ELSE file_name END AS stem,
             count(*) AS audio_files, sum(size_bytes)::BIGINT AS audio_bytes
      FROM audio_files GROUP BY 1)
SELECT coalesce(e.stem, a.stem) AS stem, coalesce(e.events, 0) AS events, coalesce(a.audio_files, 0) AS audio_files,
       a.audio_bytes,
       CASE WHEN coalesce(e.events, 0) > 0 AND coalesce(a.audio_files, 0) > 0 THEN 'ok'
            WHEN coalesce(e.events, 0) > 0 THEN 'missing_audio' ELSE 'orphan_audio' END AS status
FROM e FULL OUTER JOIN a ON a.stem = e.stem
