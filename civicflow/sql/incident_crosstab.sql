WITH cur AS (
  SELECT * FROM shootings
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY loaded_at DESC) = 1
)
SELECT threat_level,
  count(*) FILTER (WHERE f = 'not') AS flee_not, count(*) FILTER (WHERE f = 'foot') AS flee_foot,
  count(*) FILTER (WHERE f = 'car') AS flee_car, count(*) FILTER (WHERE f = 'other') AS flee_other,
  count(*) FILTER (WHERE f = 'N/A') AS flee_na,
  count(*) FILTER (WHERE f NOT IN ('not', 'foot', 'car', 'other', 'N/A')) AS flee_else, count(*) AS total
FROM (SELECT threat_level, coalesce(flee, 'N/A') AS f FROM cur) GROUP BY threat_level
