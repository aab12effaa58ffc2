WITH good AS (
  SELECT * FROM unemployment_responses
  WHERE status = 200 AND json_valid(body) AND json_type(body) = 'OBJECT'
    AND json_type(json_extract(body, '$.CountyList')) = 'ARRAY'
), e AS (
  SELECT response_id, state_code, fetched_at, unnest(json_extract(body, '$.CountyList[*]')) AS e,
         unnest(range(1, CAST(json_array_length(json_extract(body, '$.CountyList')) AS BIGINT) + 1)) AS position
  FROM good
)
SELECT response_id, CAST(position AS INTEGER) AS position, state_code AS state_id, fetched_at,
  json_extract_string(e, '$.AreaID') AS area_id, json_extract_string(e, '$.AreaName') AS area_name,
  json_extract_string(e, '$.AreaType') AS area_type, json_extract_string(e, '$.Stfips') AS stfips,
  json_extract_string(e, '$.UnEmpCount') AS unemployment_count, json_extract_string(e, '$.UnEmpRate') AS unemployment_rate
FROM e
