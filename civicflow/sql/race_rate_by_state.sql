WITH cur AS (
  SELECT * FROM shootings
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY loaded_at DESC) = 1
), leaves AS (
  SELECT s.state_id, c.county_name, upper(c.race) AS race,
         CASE WHEN regexp_full_match(population, '-?[0-9]+') THEN TRY_CAST(population AS INTEGER) END AS p
  FROM census_segments c JOIN (SELECT DISTINCT state_name, state_id FROM us_cities) s ON s.state_name = c.state_name
  WHERE year = '2010' AND race IS NOT NULL AND sex IS NOT NULL AND min_age IS NOT NULL
), labelled AS (
  SELECT state_id, county_name, p,
         CASE WHEN starts_with(race, 'WHITE') THEN 'White' WHEN starts_with(race, 'BLACK') THEN 'Black'
              WHEN starts_with(race, 'ASIAN') THEN 'Asian' WHEN starts_with(race, 'AMERICAN INDIAN') THEN 'Native'
              WHEN race = 'HISPANIC OR LATINO' THEN 'Hispanic' END AS label
  FROM leaves
), census AS (
  SELECT state_id, label, sum(p) AS p, count(DISTINCT county_name) AS counties
  FROM labelled WHERE label IS NOT NULL GROUP BY 1, 2
), inc AS (
  SELECT state AS state_id, label, count(*) AS incidents
  FROM cur JOIN (VALUES ('A', 'Asian'), ('B', 'Black'), ('N', 'Native'), ('H', 'Hispanic'), ('W', 'White')) v(code, label)
    ON code = race
  GROUP BY 1, 2
), covered AS (
  SELECT state_id, label, coalesce(incidents, 0) AS incidents,
         CAST(CASE WHEN counties = all_counties THEN p END AS BIGINT) AS population
  FROM census FULL JOIN inc USING (state_id, label)
  JOIN (SELECT state_id, count(DISTINCT county_name) AS all_counties FROM leaves GROUP BY 1) USING (state_id)
)
SELECT state_id, label AS race, incidents, population,
       CASE WHEN population > 0 THEN incidents * 100000.0 / population END AS per_100k
FROM covered
