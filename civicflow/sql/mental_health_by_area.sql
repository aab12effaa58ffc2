WITH cur AS (
  SELECT * FROM shootings
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY loaded_at DESC) = 1
)
SELECT state AS state_id, county, 0 AS level, count(*) AS incidents, count(*) FILTER (WHERE mental_illness) AS mental_health_incidents FROM cur GROUP BY state, county
UNION ALL SELECT state, NULL, 1, count(*), count(*) FILTER (WHERE mental_illness) FROM cur GROUP BY state
UNION ALL SELECT NULL, NULL, 2, count(*), count(*) FILTER (WHERE mental_illness) FROM cur
