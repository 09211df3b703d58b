WITH $from_bronze
SELECT * FROM silver
