WITH cur AS (
  SELECT * FROM shootings
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY loaded_at DESC) = 1
)
SELECT CAST(year(d) AS INTEGER) AS year, count(*) AS incidents, count(*) FILTER (WHERE body_camera) AS with_body_camera,
       (count(*) FILTER (WHERE body_camera)) / count(*) AS share
FROM (SELECT CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(date, '%Y-%m-%d') AS DATE) END AS d, body_camera FROM cur) WHERE d IS NOT NULL GROUP BY 1
