WITH cur AS (
  SELECT * FROM shootings
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY loaded_at DESC) = 1
)
SELECT id, name, CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(date, '%Y-%m-%d') AS DATE) END AS date, armed_with AS armed, age, gender, CASE race WHEN 'W' THEN 'White' WHEN 'B' THEN 'Black' WHEN 'H' THEN 'Hispanic' WHEN 'A' THEN 'Asian' WHEN 'N' THEN 'Native' WHEN 'O' THEN 'Other' WHEN 'B;H' THEN 'Black and Hispanic' ELSE 'Not Documented' END AS race, city, county, state,
       mental_illness, threat_level, flee, body_camera, agency_ids
FROM cur
