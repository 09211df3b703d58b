WITH $from_bronze
SELECT year, month, round(sum(sales), 2) AS sales, round(sum(profit), 2) AS profit
FROM silver
GROUP BY year, month
ORDER BY year, month
