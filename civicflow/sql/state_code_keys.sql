SELECT DISTINCT trim(k, E' \t\r\n') AS state_code
FROM (SELECT unnest(string_split(line, ',')) AS k FROM state_codes)
WHERE trim(k, E' \t\r\n') <> ''
