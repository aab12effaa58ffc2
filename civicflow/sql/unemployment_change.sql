WITH good AS (
  SELECT *, CAST(timezone('UTC', fetched_at) AS DATE) AS d FROM unemployment_responses
  WHERE status = 200 AND json_valid(body) AND json_type(body) = 'OBJECT'
), wk AS (
  SELECT *, d - CAST((isodow(d) - 1) AS INTEGER) AS week_start FROM good
  QUALIFY row_number() OVER (PARTITION BY state_code, d - CAST((isodow(d) - 1) AS INTEGER)
                             ORDER BY fetched_at DESC, response_id DESC) = 1
), hist AS (
  SELECT DISTINCT state_code AS state_id, week_start,
         replace(json_extract_string(e, '$.AreaName'), ' County', '') AS county,
         json_extract_string(e, '$.AreaType') AS area_type,
         round(CAST(TRY_CAST(json_extract_string(e, '$.UnEmpRate') AS FLOAT) AS DOUBLE), 1) AS unemployment_rate,
         CASE WHEN regexp_full_match(json_extract_string(e, '$.UnEmpCount'), '-?[0-9]+')
              THEN TRY_CAST(json_extract_string(e, '$.UnEmpCount') AS INTEGER) END AS unemployment_count
  FROM (SELECT state_code, week_start, unnest(json_extract(body, '$.CountyList[*]')) AS e FROM wk)
), weekly AS (
  SELECT state_id, county, week_start, max(unemployment_rate) AS unemployment_rate
  FROM hist WHERE area_type = '04' GROUP BY ALL
)
SELECT state_id, county, week_start, unemployment_rate,
       lag(unemployment_rate) OVER (PARTITION BY state_id, county ORDER BY week_start) AS previous_rate,
       unemployment_rate - lag(unemployment_rate) OVER (PARTITION BY state_id, county ORDER BY week_start) AS change
FROM weekly
