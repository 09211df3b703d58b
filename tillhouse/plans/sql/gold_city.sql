WITH $from_bronze
SELECT city, round(sum(sales), 2) AS sales, round(sum(profit), 2) AS profit
FROM silver
GROUP BY city
ORDER BY sales DESC, city NULLS FIRST
