WITH cur AS (
  SELECT * FROM shootings
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY loaded_at DESC) = 1
)
SELECT 'mental_illness' AS column_name, CAST(mental_illness AS VARCHAR) AS value, count(*) AS incidents FROM cur GROUP BY 2
UNION ALL SELECT 'armed_with', armed_with, count(*) FROM cur GROUP BY 2
UNION ALL SELECT 'flee', flee, count(*) FROM cur GROUP BY 2
UNION ALL SELECT 'race_source', race_source, count(*) FROM cur GROUP BY 2
