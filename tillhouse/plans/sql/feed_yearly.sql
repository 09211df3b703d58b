SELECT * REPLACE (year::VARCHAR AS year) FROM ($gold_year) years ORDER BY years.year
