WITH cur AS (
  SELECT * FROM shootings
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY loaded_at DESC) = 1
)
SELECT state AS state_id, county, city, 0 AS level, count(*) AS incidents FROM cur GROUP BY ALL
UNION ALL
SELECT state, county, NULL, 1, count(*) FROM cur GROUP BY state, county
UNION ALL
SELECT state, NULL, NULL, 2, count(*) FROM cur GROUP BY state
UNION ALL
SELECT NULL, NULL, NULL, 3, count(*) FROM cur
