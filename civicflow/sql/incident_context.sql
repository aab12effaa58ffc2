WITH cur AS (
  SELECT * FROM shootings
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY loaded_at DESC) = 1
), keys AS (
  SELECT DISTINCT trim(k, E' \t\r\n') AS state_code
  FROM (SELECT unnest(string_split(line, ',')) AS k FROM state_codes)
  WHERE trim(k, E' \t\r\n') <> ''
), good AS (
  SELECT r.* FROM unemployment_responses r JOIN keys k ON r.state_code = k.state_code
  WHERE r.status = 200 AND json_valid(r.body) AND json_type(r.body) = 'OBJECT'
  QUALIFY row_number() OVER (PARTITION BY r.state_code ORDER BY r.fetched_at DESC, r.response_id DESC) = 1
), staged AS (
  SELECT state_code AS state_id,
         json_extract_string(e, '$.AreaName') AS area_name,
         json_extract_string(e, '$.UnEmpCount') AS unemployment_count,
         json_extract_string(e, '$.UnEmpRate') AS unemployment_rate
  FROM (SELECT state_code, unnest(json_extract(body, '$.CountyList[*]')) AS e FROM good)
), inc AS (
  SELECT *, TRY_CAST(trim(agency_ids, ' ') AS BIGINT) AS agency_id
  FROM cur
  WHERE state = 'CA' AND regexp_full_match(agency_ids, ' *[0-9]+ *')
)
SELECT c.state_name, c.county_name AS county, i.name, i.armed_with AS armed, i.age, i.gender,
       i.mental_illness, i.threat_level, i.flee, i.body_camera,
       CASE i.race WHEN 'W' THEN 'White' WHEN 'B' THEN 'Black' WHEN 'H' THEN 'Hispanic'
         WHEN 'A' THEN 'Asian' WHEN 'N' THEN 'Native' WHEN 'O' THEN 'Other'
         WHEN 'B;H' THEN 'Black and Hispanic' ELSE 'Not Documented' END AS race,
       u.unemployment_count, u.unemployment_rate, a.name AS agency_name, a.type AS agency_dept
FROM inc i
JOIN agencies a ON a.id = i.agency_id
JOIN us_cities c ON c.state_id = i.state AND c.city = i.city
JOIN staged u ON u.state_id = i.state AND replace(u.area_name, ' County', '') = c.county_name
