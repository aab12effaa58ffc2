WITH rows AS (SELECT DISTINCT * FROM census_segments),
sub AS (
  SELECT state_name, county_name, race, min_age, max_age, year, CAST(population AS BIGINT) AS reported
  FROM rows WHERE sex IS NULL AND race IS NOT NULL AND regexp_full_match(population, '-?[0-9]+')
), parts AS (
  SELECT state_name, county_name, race, min_age, max_age, year,
         sum(CASE WHEN regexp_full_match(population, '-?[0-9]+') THEN CAST(population AS BIGINT) END) AS parts_sum
  FROM rows WHERE sex IS NOT NULL GROUP BY ALL
)
SELECT s.*, p.parts_sum FROM sub s LEFT JOIN parts p
  ON s.state_name = p.state_name AND s.county_name = p.county_name AND s.race = p.race
 AND s.min_age IS NOT DISTINCT FROM p.min_age AND s.max_age IS NOT DISTINCT FROM p.max_age AND s.year = p.year
WHERE p.parts_sum IS NULL OR p.parts_sum <> s.reported
