WITH cur AS (
  SELECT * FROM shootings
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY loaded_at DESC) = 1
)
SELECT id, name,
       CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
            THEN CAST(try_strptime(date, '%Y-%m-%d') AS DATE) END AS date,
       coalesce(armed_with, 'unknown') AS armed_with, age,
       CASE WHEN gender = 'male' THEN 'Male' ELSE 'Female' END AS gender,
       CASE race WHEN 'A' THEN 'Asian' WHEN 'B' THEN 'Black' WHEN 'N' THEN 'Native'
         WHEN 'H' THEN 'Hispanic' WHEN 'W' THEN 'White' WHEN 'O' THEN 'Other'
         ELSE 'Not Documented' END AS race,
       state AS state_id, county, city, mental_illness, threat_level,
       coalesce(flee, 'N/A') AS flee, body_camera, agency_ids
FROM cur
