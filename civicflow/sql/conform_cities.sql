SELECT state_id, state_name, county_name AS county, city FROM us_cities
