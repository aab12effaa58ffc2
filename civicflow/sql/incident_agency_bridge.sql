WITH cur AS (
  SELECT * FROM shootings
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY loaded_at DESC) = 1
), items AS (
  SELECT DISTINCT id AS incident_id, TRY_CAST(trim(item, ' ') AS BIGINT) AS agency_id
  FROM (SELECT id, unnest(string_split(agency_ids, ';')) AS item FROM cur)
  WHERE regexp_full_match(trim(item, ' '), '[0-9]+')
)
SELECT i.incident_id, i.agency_id, a.name AS agency_name, a.type AS agency_type, a.state AS agency_state
FROM items i JOIN agencies a ON a.id = i.agency_id
