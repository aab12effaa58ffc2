WITH latest AS (
  SELECT * FROM shootings QUALIFY row_number() OVER (PARTITION BY id ORDER BY loaded_at DESC) = 1
), keys AS (
  SELECT DISTINCT trim(k, E' \t\r\n') AS state_code
  FROM (SELECT unnest(string_split(line, ',')) AS k FROM state_codes)
), good AS (
  SELECT r.* FROM unemployment_responses r JOIN keys USING (state_code)
  WHERE status = 200 AND json_valid(body) AND json_type(body) = 'OBJECT'
  QUALIFY row_number() OVER (PARTITION BY state_code ORDER BY fetched_at DESC, response_id DESC) = 1
), rates AS (
  SELECT state_code AS state, replace(json_extract_string(e, '$.AreaName'), ' County', '') AS county,
    max(round(CAST(TRY_CAST(json_extract_string(e, '$.UnEmpRate') AS FLOAT) AS DOUBLE), 1)) AS rate
  FROM (SELECT state_code, unnest(json_extract(body, '$.CountyList[*]')) AS e FROM good)
  WHERE json_extract_string(e, '$.AreaType') = '04' GROUP BY ALL
), placed AS (
  SELECT l.state AS state_id, l.city, l.mental_illness, CAST(CAST(floor(r.rate) AS BIGINT) AS VARCHAR) AS unemployment_band,
    CASE l.race WHEN 'A' THEN 'Asian' WHEN 'B' THEN 'Black' WHEN 'N' THEN 'Native' WHEN 'H' THEN 'Hispanic'
      WHEN 'W' THEN 'White' WHEN 'O' THEN 'Other' ELSE 'Not Documented' END AS race
  FROM latest l LEFT JOIN rates r ON l.state = r.state AND l.county = r.county
)
SELECT grouping(city) = 0 AS by_city, grouping(race) = 0 AS by_race, grouping(unemployment_band) = 0 AS by_band,
  state_id, city, race, unemployment_band, count(*) AS incidents,
  count(*) FILTER (WHERE mental_illness) AS mental_health_incidents
FROM placed
GROUP BY CUBE ((state_id, city), race, unemployment_band)
