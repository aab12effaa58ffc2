WITH cur AS (
  SELECT * FROM shootings
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY loaded_at DESC) = 1
), keys AS (
  SELECT DISTINCT trim(k, E' \t\r\n') AS state_code
  FROM (SELECT unnest(string_split(line, ',')) AS k FROM state_codes)
  WHERE trim(k, E' \t\r\n') <> ''
), flagged AS (
  SELECT id, list_filter([
    CASE WHEN NOT coalesce(regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_strptime(date, '%Y-%m-%d') IS NOT NULL, false) THEN 'date_invalid' END,
    CASE WHEN state IS NULL OR state NOT IN (SELECT state_code FROM keys) THEN 'state_unknown' END,
    CASE WHEN age IS NOT NULL AND (age < 0 OR age > 110) THEN 'age_out_of_range' END,
    CASE WHEN agency_ids IS NOT NULL AND len(list_filter(string_split(agency_ids, ';'),
              lambda x: NOT regexp_full_match(trim(x, ' '), '[0-9]+'))) > 0 THEN 'agency_ids_malformed' END,
    CASE WHEN latitude IS NULL OR longitude IS NULL THEN 'coordinates_missing' END
  ], lambda x: x IS NOT NULL) AS failed_rules
  FROM cur
)
SELECT id, failed_rules FROM flagged WHERE len(failed_rules) > 0
