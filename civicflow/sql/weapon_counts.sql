WITH cur AS (
  SELECT * FROM shootings
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY loaded_at DESC) = 1
), items AS (
  SELECT id, trim(item, ' ') AS weapon
  FROM (SELECT id, unnest(string_split(armed_with, ';')) AS item FROM cur WHERE armed_with IS NOT NULL)
  UNION ALL
  SELECT id, NULL FROM cur WHERE armed_with IS NULL
)
SELECT weapon, count(DISTINCT id) AS incidents FROM items
WHERE weapon IS NULL OR weapon <> ''
GROUP BY weapon
