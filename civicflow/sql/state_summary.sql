WITH cur AS (
  SELECT * FROM shootings
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY loaded_at DESC) = 1
), demo AS (
  SELECT DISTINCT s.state_id, m.state_name, replace(m.county_name, ' County', '') AS county, m.race, m.sex, m.population, m.year
  FROM (
    SELECT state_name, county_name, sex, year,
           CASE WHEN starts_with(race, 'AMERICAN INDIAN') THEN 'American Indian'
              WHEN starts_with(race, 'SOME OTHER RACE') THEN 'Other'
              WHEN starts_with(race, 'WHITE') THEN 'White'
              WHEN starts_with(race, 'ASIAN') THEN 'Asian'
              WHEN starts_with(race, 'NATIVE HAWAIIAN') THEN 'Native Hawaiian'
              WHEN starts_with(race, 'TWO OR MORE') THEN 'Mixed'
              WHEN starts_with(race, 'BLACK') THEN 'Black' END AS race,
           sum(CASE WHEN regexp_full_match(population, '-?[0-9]+') THEN TRY_CAST(population AS INTEGER) END) AS population
    FROM census_segments
    WHERE race IS NOT NULL AND sex IS NOT NULL AND min_age IS NOT NULL AND max_age IS NOT NULL
      AND state_name <> 'Puerto Rico'
    GROUP BY state_name, county_name, sex, census_segments.race, year
  ) m JOIN (SELECT DISTINCT state_name, state_id FROM us_cities) s ON s.state_name = m.state_name
), st AS (
  SELECT state_id, min(state_name) AS state_name FROM us_cities GROUP BY state_id
), inc AS (
  SELECT state AS state_id, count(*) AS incidents FROM cur GROUP BY state
), pop AS (
  SELECT state_id, sum(population) AS population FROM demo WHERE year = '2010' GROUP BY state_id
)
SELECT st.state_id, st.state_name, coalesce(inc.incidents, 0) AS incidents, pop.population,
       CASE WHEN pop.population IS NULL OR pop.population = 0 THEN NULL
            ELSE coalesce(inc.incidents, 0) * 100000.0 / pop.population END AS per_100k
FROM st LEFT JOIN inc USING (state_id) LEFT JOIN pop USING (state_id)
