SELECT 'shootings' AS table_name, count(*) AS row_count FROM shootings
UNION ALL SELECT 'agencies', count(*) FROM agencies
UNION ALL SELECT 'us_cities', count(*) FROM us_cities
UNION ALL SELECT 'census_segments', count(*) FROM census_segments
UNION ALL SELECT 'unemployment_responses', count(*) FROM unemployment_responses
UNION ALL SELECT 'state_codes', count(*) FROM state_codes
