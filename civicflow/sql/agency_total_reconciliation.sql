WITH cur AS (
  SELECT * FROM shootings
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY loaded_at DESC) = 1
), items AS (
  SELECT DISTINCT id AS incident_id, TRY_CAST(trim(item, ' ') AS BIGINT) AS agency_id
  FROM (SELECT id, unnest(string_split(agency_ids, ';')) AS item FROM cur)
  WHERE regexp_full_match(trim(item, ' '), '[0-9]+')
), linked AS (SELECT agency_id, count(DISTINCT incident_id) AS n FROM items GROUP BY 1)
SELECT a.id, a.name, a.total_shootings, coalesce(l.n, 0) AS linked_incidents,
       a.total_shootings - coalesce(l.n, 0) AS difference
FROM agencies a LEFT JOIN linked l ON l.agency_id = a.id
