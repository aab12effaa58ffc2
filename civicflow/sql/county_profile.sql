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
), ue AS (
  SELECT DISTINCT state_code AS state_id,
         replace(json_extract_string(e, '$.AreaName'), ' County', '') AS county,
         json_extract_string(e, '$.AreaType') AS area_type,
         CASE WHEN regexp_full_match(json_extract_string(e, '$.UnEmpCount'), '-?[0-9]+')
              THEN TRY_CAST(json_extract_string(e, '$.UnEmpCount') AS INTEGER) END AS unemployment_count,
         round(CAST(TRY_CAST(json_extract_string(e, '$.UnEmpRate') AS FLOAT) AS DOUBLE), 1) AS unemployment_rate
  FROM (SELECT state_code, unnest(json_extract(body, '$.CountyList[*]')) AS e FROM good)
), demo AS (
  SELECT DISTINCT s.state_id, replace(m.county_name, ' County', '') AS county,
         CASE WHEN starts_with(m.race, 'AMERICAN INDIAN') THEN 'American Indian'
              WHEN starts_with(m.race, 'SOME OTHER RACE') THEN 'Other'
              WHEN starts_with(m.race, 'WHITE') THEN 'White'
              WHEN starts_with(m.race, 'ASIAN') THEN 'Asian'
              WHEN starts_with(m.race, 'NATIVE HAWAIIAN') THEN 'Native Hawaiian'
              WHEN starts_with(m.race, 'TWO OR MORE') THEN 'Mixed'
              WHEN starts_with(m.race, 'BLACK') THEN 'Black' END AS race,
         m.sex AS gender, m.population, m.year, m.state_name
  FROM (
    SELECT state_name, county_name, sex, race, year,
           sum(CASE WHEN regexp_full_match(population, '-?[0-9]+') THEN TRY_CAST(population AS INTEGER) END) AS population
    FROM census_segments
    WHERE race IS NOT NULL AND sex IS NOT NULL AND min_age IS NOT NULL AND max_age IS NOT NULL
      AND state_name <> 'Puerto Rico'
    GROUP BY ALL
  ) m JOIN (SELECT DISTINCT state_name, state_id FROM us_cities) s ON s.state_name = m.state_name
), counties AS (
  SELECT DISTINCT state_id, county_name AS county FROM us_cities
)
SELECT c.state_id, c.county,
       (SELECT count(*) FROM cur i WHERE i.state = c.state_id AND i.county = c.county) AS incidents,
       p.population,
       r.unemployment_count, r.unemployment_rate,
       CASE WHEN p.population IS NULL OR p.population = 0 THEN NULL
            ELSE (SELECT count(*) FROM cur i WHERE i.state = c.state_id AND i.county = c.county) * 100000.0 / p.population END AS per_100k
FROM counties c
LEFT JOIN (SELECT state_id, county, sum(population) AS population FROM demo WHERE year = '2010' GROUP BY ALL) p
  ON p.state_id = c.state_id AND p.county = c.county
LEFT JOIN (SELECT state_id, county, max(unemployment_count) AS unemployment_count, max(unemployment_rate) AS unemployment_rate
           FROM ue WHERE area_type = '04' GROUP BY ALL) r
  ON r.state_id = c.state_id AND r.county = c.county
