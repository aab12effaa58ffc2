SELECT CAST(position AS INTEGER) AS position, id, name, type, state, total_shootings FROM (
  SELECT *, row_number() OVER (ORDER BY total_shootings DESC, id ASC) AS position
  FROM agencies WHERE total_shootings IS NOT NULL
) WHERE position <= 10
