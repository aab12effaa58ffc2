WITH cp AS (
  SELECT state_name, county_name,
         sum(CASE WHEN regexp_full_match(population, '-?[0-9]+') THEN TRY_CAST(population AS INTEGER) END) AS population
  FROM census_segments
  WHERE year = '2010' AND race IS NOT NULL AND sex IS NOT NULL AND min_age IS NOT NULL AND max_age IS NOT NULL
  GROUP BY ALL
)
SELECT CAST(1 + (SELECT count(*) FROM cp o WHERE o.population > c.population OR (c.population IS NULL AND o.population IS NOT NULL)) AS INTEGER) AS rank,
       state_name, county_name, CAST(population AS BIGINT) AS population
FROM cp c
