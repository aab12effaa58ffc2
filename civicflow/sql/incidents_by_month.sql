WITH cur AS (
  SELECT * FROM shootings
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY loaded_at DESC) = 1
)
SELECT state, CAST(date_trunc('month', d) AS DATE) AS month, count(*) AS incidents
FROM (SELECT state, CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(date, '%Y-%m-%d') AS DATE) END AS d FROM cur) WHERE d IS NOT NULL GROUP BY ALL
