WITH cur AS (
  SELECT * FROM shootings
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY loaded_at DESC) = 1
), items AS (
  SELECT DISTINCT id AS incident_id, trim(item, ' ') AS agency_ref
  FROM (SELECT id, unnest(string_split(agency_ids, ';')) AS item FROM cur)
  WHERE trim(item, ' ') <> ''
)
SELECT incident_id, agency_ref,
       CASE WHEN NOT regexp_full_match(agency_ref, '[0-9]+') THEN 'not_an_integer' ELSE 'unknown_agency' END AS reason
FROM items i
WHERE NOT regexp_full_match(agency_ref, '[0-9]+')
   OR NOT EXISTS (SELECT 1 FROM agencies a WHERE a.id = TRY_CAST(i.agency_ref AS BIGINT))
