WITH {request_outcomes}
SELECT request_key, trunc(200 * speed)::INTEGER AS words_per_minute,
       CASE WHEN pitch < 1 THEN 'Low' WHEN pitch > 1 THEN 'High' ELSE 'Normal' END AS pitch_label,
       regexp_replace(speed::VARCHAR, '\.0$', '') || 'x' AS speed_label,
       volume::VARCHAR || '%' AS volume_label, volume / 100 AS gain,
       upper(voice) AS voice_label, upper(language) AS language_label,
       CASE emotion WHEN 'happy' THEN '😊' WHEN 'sad' THEN '😢' WHEN 'angry' THEN '😠' ELSE '😌' END AS emotion_label
FROM outcomes WHERE reason = 'ok'
