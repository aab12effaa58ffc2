SELECT year, count(*) AS row_count FROM census_segments GROUP BY year
