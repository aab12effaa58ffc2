SELECT id, name, state, total_shootings,
       CAST(row_number() OVER (ORDER BY total_shootings DESC NULLS LAST, id ASC) AS INTEGER) AS position
FROM agencies WHERE contains(name, 'Police')
