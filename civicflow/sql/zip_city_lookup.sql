WITH z AS (
  SELECT DISTINCT zip, id AS city_id, city, state_id
  FROM (SELECT unnest(regexp_split_to_array(zips, '\s+')) AS zip, id, city, state_id FROM us_cities)
  WHERE zip <> ''
)
SELECT z.*, CAST(count(DISTINCT city_id) OVER (PARTITION BY zip) AS INTEGER) AS cities_sharing FROM z
