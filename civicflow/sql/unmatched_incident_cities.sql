WITH cur AS (
  SELECT * FROM shootings
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY loaded_at DESC) = 1
), unmatched AS (
  SELECT state, city, count(*) AS incidents FROM cur c
  WHERE NOT EXISTS (SELECT 1 FROM us_cities u WHERE u.state_id = c.state AND u.city = c.city)
  GROUP BY state, city
)
SELECT m.state, m.city, m.incidents,
       EXISTS (SELECT 1 FROM us_cities u
               WHERE u.state_id = upper(trim(m.state, ' '))
                 AND (lower(trim(u.city, ' ')) = lower(trim(m.city, ' '))
                      OR lower(trim(u.city_ascii, ' ')) = lower(trim(m.city, ' ')))) AS normalized_match
FROM unmatched m
