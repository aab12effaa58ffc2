SELECT state_name, county_name, CAST(sum(CASE WHEN regexp_full_match(population, '-?[0-9]+') THEN TRY_CAST(population AS INTEGER) END) AS BIGINT) AS population
FROM census_segments WHERE year = '2010' AND race IS NOT NULL AND sex IS NOT NULL AND min_age IS NOT NULL AND max_age IS NOT NULL GROUP BY ALL
