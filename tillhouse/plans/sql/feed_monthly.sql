SELECT * REPLACE (year::VARCHAR AS year) FROM ($gold_month) months ORDER BY months.year, month
