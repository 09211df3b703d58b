WITH $from_bronze
SELECT year, quarter, month, count(*) AS lines, count(DISTINCT order_date) AS order_days
FROM silver
GROUP BY year, quarter, month
