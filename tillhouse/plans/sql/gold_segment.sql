WITH $from_bronze
SELECT customer_segment, round(sum(sales), 2) AS sales, round(sum(profit), 2) AS profit,
    count(*) AS orders
FROM silver
GROUP BY customer_segment
ORDER BY sales DESC, customer_segment NULLS FIRST
