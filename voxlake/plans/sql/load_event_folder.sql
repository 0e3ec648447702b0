WITH ev AS (
  SELECT folder, file_name, written_at, body, body::JSON AS j
  FROM (SELECT * FROM event_files
        WHERE file_name LIKE '%.json'
          AND (CASE WHEN json_valid(body) THEN json_type(body::JSON) END) = 'OBJECT')
)
SELECT folder, file_name, (j->>'$.timestamp')::DOUBLE AS timestamp,
       to_timestamp(trunc((j->>'$.timestamp')::DOUBLE)) AS event_time,
       j->>'$.datetime' AS datetime, j->>'$.request_id' AS request_id, j->>'$.text' AS text,
       TRY_CAST(j->>'$.length' AS INTEGER) AS length, j->>'$.filename' AS filename,
       j->>'$.file_size' AS file_size, j->>'$.voice_provider' AS voice_provider,
       j->>'$.voice_selection' AS voice_selection, j->>'$.language_selected' AS language_selected,
       j->>'$.emotion_selected' AS emotion_selected, (j->>'$.speed')::DOUBLE AS speed,
       (j->>'$.pitch')::DOUBLE AS pitch, TRY_CAST(j->>'$.volume' AS INTEGER) AS volume,
       (j->>'$.processing_time')::DOUBLE AS processing_time, (j->>'$.success')::BOOLEAN AS success,
       j->>'$.client_ip' AS client_ip, j->>'$.hostname' AS hostname,
       json_exists(j, '$.service') AS is_legacy
FROM ev
