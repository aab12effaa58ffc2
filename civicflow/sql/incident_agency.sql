WITH cur AS (
  SELECT * FROM shootings
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY loaded_at DESC) = 1
)
SELECT c.id AS incident_id, c.name AS victim_name, a.name AS agency_name, a.state,
       a.type AS department_type, a.total_shootings AS department_total_shootings
FROM cur c JOIN agencies a ON a.id = TRY_CAST(trim(c.agency_ids, ' ') AS BIGINT)
WHERE regexp_full_match(c.agency_ids, ' *[0-9]+ *')
