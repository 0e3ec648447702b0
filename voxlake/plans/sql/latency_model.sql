WITH ev AS (
  SELECT folder, file_name, written_at, body, body::JSON AS j
  FROM (SELECT * FROM event_files
        WHERE file_name LIKE '%.json'
          AND (CASE WHEN json_valid(body) THEN json_type(body::JSON) END) = 'OBJECT')
),
e AS (
  SELECT coalesce(j->>'$.language_selected', 'en') AS language,
         TRY_CAST(j->>'$.length' AS INTEGER)::DOUBLE AS x, (j->>'$.processing_time')::DOUBLE AS y
  FROM ev),
g AS (
  SELECT language, count(*) AS n, avg(x) AS mx, avg(y) AS my, var_pop(x) AS vx, var_pop(y) AS vy,
         regr_slope(y, x) AS slope, regr_intercept(y, x) AS intercept, regr_r2(y, x) AS r2
  FROM e WHERE x IS NOT NULL AND y IS NOT NULL GROUP BY 1)
SELECT language, n,
       CASE WHEN vx = 0 THEN my ELSE intercept END AS intercept,
       CASE WHEN vx = 0 THEN 0.0 ELSE slope END AS slope,
       CASE WHEN vy = 0 THEN NULL WHEN vx = 0 THEN 0.0 ELSE r2 END AS r2
FROM g
