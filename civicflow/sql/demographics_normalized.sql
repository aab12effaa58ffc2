SELECT state_name, county_name, CASE WHEN starts_with(race, 'AMERICAN INDIAN') THEN 'American Indian' WHEN starts_with(race, 'SOME OTHER RACE') THEN 'Other' WHEN starts_with(race, 'WHITE') THEN 'White' WHEN starts_with(race, 'ASIAN') THEN 'Asian' WHEN starts_with(race, 'NATIVE HAWAIIAN') THEN 'Native Hawaiian' WHEN starts_with(race, 'TWO OR MORE') THEN 'Mixed' WHEN starts_with(race, 'BLACK') THEN 'African American' END AS race, sex,
       CASE WHEN regexp_full_match(min_age, '-?[0-9]+') THEN TRY_CAST(min_age AS INTEGER) END AS min_age,
       CASE WHEN regexp_full_match(max_age, '-?[0-9]+') THEN TRY_CAST(max_age AS INTEGER) END AS max_age,
       CASE WHEN regexp_full_match(population, '-?[0-9]+') THEN TRY_CAST(population AS INTEGER) END AS population, year
FROM census_segments WHERE year = '2010' AND race IS NOT NULL AND sex IS NOT NULL AND min_age IS NOT NULL AND max_age IS NOT NULL
