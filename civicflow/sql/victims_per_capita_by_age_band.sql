WITH cur AS (
  SELECT * FROM shootings
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY loaded_at DESC) = 1
), pop AS (
  SELECT s.state_id, p.min_age, sum(p.population) AS population FROM (
    SELECT state_name, CASE WHEN regexp_full_match(min_age, '-?[0-9]+') THEN TRY_CAST(min_age AS INTEGER) END AS min_age,
           sum(CASE WHEN regexp_full_match(population, '-?[0-9]+') THEN TRY_CAST(population AS INTEGER) END) AS population
    FROM census_segments WHERE year = '2010' AND race IS NULL AND sex IS NOT NULL AND min_age IS NOT NULL
    GROUP BY ALL
  ) p JOIN (SELECT DISTINCT state_name, state_id FROM us_cities) s ON s.state_name = p.state_name
  GROUP BY ALL
), inc AS (
  SELECT state AS state_id, CAST(least(5 * floor(age / 5), 85) AS INTEGER) AS min_age, count(*) AS incidents
  FROM cur WHERE age IS NOT NULL AND state IS NOT NULL GROUP BY ALL
)
SELECT p.state_id, p.min_age, coalesce(i.incidents, 0) AS incidents, CAST(p.population AS BIGINT) AS population,
       CASE WHEN p.population IS NULL OR p.population = 0 THEN NULL ELSE coalesce(i.incidents, 0) * 100000.0 / p.population END AS per_100k
FROM pop p LEFT JOIN inc i ON i.state_id = p.state_id AND i.min_age IS NOT DISTINCT FROM p.min_age
