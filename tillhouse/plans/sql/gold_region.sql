WITH $from_bronze
SELECT region, round(sum(sales), 2) AS sales, round(sum(profit), 2) AS profit
FROM silver
GROUP BY region
ORDER BY sales DESC, region NULLS FIRST
