WITH leaf AS (
  SELECT *, CASE WHEN regexp_full_match(population, '-?[0-9]+') THEN TRY_CAST(population AS INTEGER) END AS p
  FROM census_segments
  WHERE year = '2010' AND race IS NOT NULL AND sex IS NOT NULL AND min_age IS NOT NULL AND max_age IS NOT NULL
    AND state_name = 'California'
), top AS (
  SELECT county_name FROM (SELECT county_name, sum(p) AS pop FROM leaf GROUP BY 1)
  ORDER BY pop DESC NULLS LAST, county_name ASC LIMIT 1
), seg AS (
  SELECT sex,
         CASE WHEN starts_with(race, 'AMERICAN INDIAN') THEN 'American Indian'
              WHEN starts_with(race, 'SOME OTHER RACE') THEN 'Other'
              WHEN starts_with(race, 'WHITE') THEN 'White'
              WHEN starts_with(race, 'ASIAN') THEN 'Asian'
              WHEN starts_with(race, 'NATIVE HAWAIIAN') THEN 'Native Hawaiian'
              WHEN starts_with(race, 'TWO OR MORE') THEN 'Mixed'
              WHEN starts_with(race, 'BLACK') THEN 'African American' END AS race,
         CAST(sum(p) AS BIGINT) AS population
  FROM leaf WHERE county_name IN (SELECT county_name FROM top) GROUP BY 1, 2
)
SELECT sex, race, population,
       CAST(row_number() OVER (ORDER BY population DESC NULLS LAST, sex ASC, race ASC NULLS LAST) AS INTEGER) AS position
FROM seg
