WITH p AS (
  SELECT DISTINCT id AS agency_id, trim(o, ' ') AS ori
  FROM (SELECT id, unnest(string_split(oricodes, ';')) AS o FROM agencies)
  WHERE trim(o, ' ') <> ''
)
SELECT agency_id, ori, CAST(count(*) OVER (PARTITION BY ori) AS INTEGER) AS shared_by FROM p
