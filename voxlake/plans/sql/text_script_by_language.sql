WITH ev AS (
  SELECT folder, file_name, written_at, body, body::JSON AS j
  FROM (SELECT * FROM event_files
        WHERE file_name LIKE '%.json'
          AND (CASE WHEN json_valid(body) THEN json_type(body::JSON) END) = 'OBJECT')
),
t AS (
  SELECT coalesce(j->>'$.language_selected', 'en') AS language, j->>'$.text' AS text,
         regexp_extract(j->>'$.text', '(\pL)', 1) AS letter
  FROM ev WHERE (j->>'$.text') IS NOT NULL)
SELECT language,
       CASE WHEN letter = '' THEN 'None'
            WHEN regexp_matches(letter, '^\p{Latin}$') THEN 'Latin'
            WHEN regexp_matches(letter, '^\p{Telugu}$') THEN 'Telugu'
            WHEN regexp_matches(letter, '^\p{Devanagari}$') THEN 'Devanagari'
            WHEN regexp_matches(letter, '^\p{Han}$') THEN 'Han'
            ELSE 'Other' END AS script,
       count(*) AS events, sum(length(text))::BIGINT AS characters
FROM t GROUP BY 1, 2
