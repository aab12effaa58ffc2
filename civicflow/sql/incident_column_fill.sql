WITH cur AS (
  SELECT * FROM shootings
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY loaded_at DESC) = 1
)
SELECT c AS column_name, filled, total FROM (
  SELECT count(*) AS total, count(id) AS id, count(date) AS date, count(threat_level) AS threat_level, count(flee) AS flee,
         count(armed_with) AS armed_with, count(city) AS city, count(county) AS county, count(state) AS state,
         count(longitude) AS longitude, count(latitude) AS latitude, count(location_precision) AS location_precision,
         count(name) AS name, count(age) AS age, count(gender) AS gender, count(race) AS race,
         count(race_source) AS race_source, count(mental_illness) AS mental_illness, count(body_camera) AS body_camera,
         count(agency_ids) AS agency_ids, count(loaded_at) AS loaded_at
  FROM cur
) UNPIVOT (filled FOR c IN (id, date, threat_level, flee, armed_with, city, county, state, longitude, latitude,
  location_precision, name, age, gender, race, race_source, mental_illness, body_camera, agency_ids, loaded_at))
