WITH sums AS (
  SELECT type, state, sum(total_shootings) AS total_shootings FROM agencies
  WHERE type IN ('local_police', 'sheriff', 'state_police', 'federal') AND total_shootings IS NOT NULL
  GROUP BY type, state
)
SELECT type, CAST(position AS INTEGER) AS position, state, CAST(total_shootings AS BIGINT) AS total_shootings FROM (
  SELECT *, row_number() OVER (PARTITION BY type ORDER BY total_shootings DESC, state ASC) AS position FROM sums
) WHERE position <= 10
