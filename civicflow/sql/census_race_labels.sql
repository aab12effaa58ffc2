SELECT DISTINCT CASE WHEN starts_with(race, 'AMERICAN INDIAN') THEN 'American Indian' WHEN starts_with(race, 'SOME OTHER RACE') THEN 'Other' WHEN starts_with(race, 'WHITE') THEN 'White' WHEN starts_with(race, 'ASIAN') THEN 'Asian' WHEN starts_with(race, 'NATIVE HAWAIIAN') THEN 'Native Hawaiian' WHEN starts_with(race, 'TWO OR MORE') THEN 'Mixed' WHEN starts_with(race, 'BLACK') THEN 'African American' END AS race FROM census_segments
