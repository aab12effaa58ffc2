SELECT id, CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(date, '%Y-%m-%d') AS DATE) END AS date, threat_level, flee, armed_with, city, county, state, longitude, latitude,
       location_precision, name, age, gender, race, race_source, mental_illness, body_camera, agency_ids, loaded_at
FROM shootings
