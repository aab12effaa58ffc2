WITH keys AS (
  SELECT DISTINCT trim(k, E' \t\r\n') AS state_code
  FROM (SELECT unnest(string_split(line, ',')) AS k FROM state_codes)
  WHERE trim(k, E' \t\r\n') <> ''
), good AS (
  SELECT r.* FROM unemployment_responses r JOIN keys k ON r.state_code = k.state_code
  WHERE r.status = 200 AND json_valid(r.body) AND json_type(r.body) = 'OBJECT'
  QUALIFY row_number() OVER (PARTITION BY r.state_code ORDER BY r.fetched_at DESC, r.response_id DESC) = 1
), staged AS (
  SELECT json_extract_string(e, '$.AreaID') AS area_id, json_extract_string(e, '$.AreaName') AS area_name,
         json_extract_string(e, '$.AreaType') AS area_type, json_extract_string(e, '$.Stfips') AS stfips,
         json_extract_string(e, '$.UnEmpCount') AS unemployment_count,
         json_extract_string(e, '$.UnEmpRate') AS unemployment_rate, state_code AS state_id
  FROM (SELECT state_code, unnest(json_extract(body, '$.CountyList[*]')) AS e FROM good)
), ue AS (
  SELECT DISTINCT state_id, replace(area_name, ' County', '') AS county, area_type,
         CASE WHEN regexp_full_match(unemployment_count, '-?[0-9]+') THEN TRY_CAST(unemployment_count AS INTEGER) END AS unemployment_count,
         round(CAST(TRY_CAST(unemployment_rate AS FLOAT) AS DOUBLE), 1) AS unemployment_rate
  FROM staged
), demo AS (
  SELECT DISTINCT s.state_id, m.state_name, replace(m.county_name, ' County', '') AS county,
         CASE WHEN starts_with(m.race, 'AMERICAN INDIAN') THEN 'American Indian'
              WHEN starts_with(m.race, 'SOME OTHER RACE') THEN 'Other'
              WHEN starts_with(m.race, 'WHITE') THEN 'White'
              WHEN starts_with(m.race, 'ASIAN') THEN 'Asian'
              WHEN starts_with(m.race, 'NATIVE HAWAIIAN') THEN 'Native Hawaiian'
              WHEN starts_with(m.race, 'TWO OR MORE') THEN 'Mixed'
              WHEN starts_with(m.race, 'BLACK') THEN 'Black' END AS race,
         m.sex AS gender, m.population, m.year
  FROM (
    SELECT state_name, county_name, sex, race, year,
           sum(CASE WHEN regexp_full_match(population, '-?[0-9]+') THEN TRY_CAST(population AS INTEGER) END) AS population
    FROM census_segments
    WHERE race IS NOT NULL AND sex IS NOT NULL AND min_age IS NOT NULL AND max_age IS NOT NULL
      AND state_name <> 'Puerto Rico'
    GROUP BY ALL
  ) m JOIN (SELECT DISTINCT state_name, state_id FROM us_cities) s ON s.state_name = m.state_name
), tagged AS (
  SELECT state_id, county_name AS county, 1 AS s FROM us_cities
  UNION ALL SELECT state_id, county, 2 FROM demo
  UNION ALL SELECT state_id, county, 3 FROM ue WHERE area_type = '04'
)
SELECT state_id, county, bool_or(s = 1) AS in_cities, bool_or(s = 2) AS in_census, bool_or(s = 3) AS in_unemployment
FROM tagged GROUP BY ALL
