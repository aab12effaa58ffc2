WITH latest AS (
  SELECT DISTINCT ON (id) id, lower(trim(state, ' ')) AS state,
    regexp_replace(lower(trim(county, ' ')), ' county$', '') AS county, lower(trim(city, ' ')) AS city,
    radians(latitude::DOUBLE) AS lat, radians(longitude::DOUBLE) AS lng
  FROM shootings ORDER BY id, loaded_at DESC
), places AS (
  SELECT county_fips, lower(trim(state_id, ' ')) AS state,
    regexp_replace(lower(trim(county_name, ' ')), ' county$', '') AS county,
    lower(trim(city, ' ')) AS city, lower(trim(city_ascii, ' ')) AS city_ascii,
    radians(try_cast(lat AS DOUBLE)) AS lat, radians(try_cast(lng AS DOUBLE)) AS lng
  FROM us_cities WHERE county_fips IS NOT NULL
), by_county AS (
  SELECT state, county, min(county_fips) AS fips FROM places
  GROUP BY state, county HAVING count(DISTINCT county_fips) = 1
), by_city AS (
  SELECT state, name, min(county_fips) AS fips
  FROM (SELECT state, city AS name, county_fips FROM places UNION SELECT state, city_ascii, county_fips FROM places)
  GROUP BY state, name HAVING count(DISTINCT county_fips) = 1
), named AS (
  SELECT l.*, c.fips AS county_code, t.fips AS city_code
  FROM latest l
  LEFT JOIN by_county c ON l.state = c.state AND l.county = c.county
  LEFT JOIN by_city t ON l.state = t.state AND l.city = t.name
), distances AS (
  SELECT n.id, p.county_fips,
    2 * 6371.0 * asin(sqrt(least(1.0, pow(sin((p.lat - n.lat) / 2), 2) + cos(n.lat) * cos(p.lat) * pow(sin((p.lng - n.lng) / 2), 2)))) AS km
  FROM named n JOIN places p ON n.state IS NULL OR n.state = p.state
  WHERE n.county_code IS NULL AND n.city_code IS NULL
), nearest AS (
  SELECT DISTINCT ON (id) id, county_fips FROM distances WHERE km <= 100 ORDER BY id, km, county_fips
)
SELECT n.id, coalesce(n.county_code, n.city_code, d.county_fips) AS county_fips,
  CASE WHEN n.county_code IS NOT NULL THEN 'county' WHEN n.city_code IS NOT NULL THEN 'city'
       WHEN d.county_fips IS NOT NULL THEN 'location' ELSE 'none' END AS method
FROM named n LEFT JOIN nearest d ON n.id = d.id
