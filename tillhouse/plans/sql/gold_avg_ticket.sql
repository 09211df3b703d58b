WITH $from_bronze
SELECT round(avg(sales), 2) AS average_ticket FROM silver
