WITH cur AS (
  SELECT * FROM shootings
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY loaded_at DESC) = 1
)
SELECT CASE race WHEN 'W' THEN 'White' WHEN 'B' THEN 'Black' WHEN 'H' THEN 'Hispanic' WHEN 'A' THEN 'Asian' WHEN 'N' THEN 'Native' WHEN 'O' THEN 'Other' WHEN 'B;H' THEN 'Black and Hispanic' ELSE 'Not Documented' END AS race, count(*) AS incidents FROM cur GROUP BY 1
