WITH $from_bronze
SELECT grouping(year, product_category, region, customer_segment)::INTEGER AS grain,
    year, product_category, region, customer_segment,
    count(*) AS lines, sum(order_quantity)::BIGINT AS quantity,
    round(sum(sales), 2) AS sales, round(sum(profit), 2) AS profit,
    count(DISTINCT customer_name) AS customers
FROM silver
GROUP BY CUBE (year, product_category, region, customer_segment)
HAVING count(*) > 0
