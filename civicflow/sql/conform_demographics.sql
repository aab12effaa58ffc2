WITH leaves AS (
  SELECT * FROM census_segments
  WHERE race IS NOT NULL AND sex IS NOT NULL AND min_age IS NOT NULL AND max_age IS NOT NULL
    AND state_name <> 'Puerto Rico'
), summed AS (
  SELECT state_name, county_name, sex, race, year,
         sum(CASE WHEN regexp_full_match(population, '-?[0-9]+') THEN TRY_CAST(population AS INTEGER) END) AS population
  FROM leaves GROUP BY state_name, county_name, sex, race, year
), states AS (
  SELECT DISTINCT state_name, state_id FROM us_cities
)
SELECT DISTINCT s.state_id, m.state_name, replace(m.county_name, ' County', '') AS county,
       CASE WHEN starts_with(m.race, 'AMERICAN INDIAN') THEN 'American Indian'
            WHEN starts_with(m.race, 'SOME OTHER RACE') THEN 'Other'
            WHEN starts_with(m.race, 'WHITE') THEN 'White'
            WHEN starts_with(m.race, 'ASIAN') THEN 'Asian'
            WHEN starts_with(m.race, 'NATIVE HAWAIIAN') THEN 'Native Hawaiian'
            WHEN starts_with(m.race, 'TWO OR MORE') THEN 'Mixed'
            WHEN starts_with(m.race, 'BLACK') THEN 'Black' END AS race,
       m.sex AS gender, CAST(m.population AS BIGINT) AS population, m.year
FROM summed m JOIN states s ON s.state_name = m.state_name
