WITH keys AS (
  SELECT DISTINCT trim(k, E' \t\r\n') AS state_code
  FROM (SELECT unnest(string_split(line, ',')) AS k FROM state_codes)
  WHERE trim(k, E' \t\r\n') <> ''
), good AS (
  SELECT r.* FROM unemployment_responses r JOIN keys k ON r.state_code = k.state_code
  WHERE r.status = 200 AND json_valid(r.body) AND json_type(r.body) = 'OBJECT'
  QUALIFY row_number() OVER (PARTITION BY r.state_code ORDER BY r.fetched_at DESC, r.response_id DESC) = 1
), staged AS (
  SELECT state_code AS state_id,
         json_extract_string(e, '$.AreaName') AS area_name,
         json_extract_string(e, '$.AreaType') AS area_type,
         json_extract_string(e, '$.UnEmpCount') AS cnt,
         json_extract_string(e, '$.UnEmpRate') AS rate
  FROM (SELECT state_code, unnest(json_extract(body, '$.CountyList[*]')) AS e FROM good)
)
SELECT DISTINCT state_id, replace(area_name, ' County', '') AS county, area_type,
       CASE WHEN regexp_full_match(cnt, '-?[0-9]+') THEN TRY_CAST(cnt AS INTEGER) END AS unemployment_count,
       round(CAST(TRY_CAST(rate AS FLOAT) AS DOUBLE), 1) AS unemployment_rate
FROM staged
