WITH $from_bronze
SELECT state, round(sum(sales), 2) AS sales, round(sum(profit), 2) AS profit
FROM silver
GROUP BY state
ORDER BY sales DESC, state NULLS FIRST
