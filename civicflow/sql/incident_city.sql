WITH cur AS (
  SELECT * FROM shootings
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY loaded_at DESC) = 1
)
SELECT c.id AS incident_id, c.city, c.state AS state_id, u.county_name AS county, u.state_name
FROM cur c JOIN us_cities u ON u.state_id = c.state AND u.city = c.city
