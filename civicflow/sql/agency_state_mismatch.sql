WITH cur AS (
  SELECT * FROM shootings
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY loaded_at DESC) = 1
), items AS (
  SELECT DISTINCT id AS incident_id, state AS incident_state, TRY_CAST(trim(item, ' ') AS BIGINT) AS agency_id
  FROM (SELECT id, state, unnest(string_split(agency_ids, ';')) AS item FROM cur WHERE state IS NOT NULL)
  WHERE regexp_full_match(trim(item, ' '), '[0-9]+')
)
SELECT i.incident_id, i.incident_state, i.agency_id, a.state AS agency_state, a.type AS agency_type
FROM items i JOIN agencies a ON a.id = i.agency_id
WHERE upper(i.incident_state) <> upper(a.state)
