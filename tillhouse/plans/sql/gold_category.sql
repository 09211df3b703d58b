WITH $from_bronze
SELECT product_category,
    round(sum(sales), 2) AS total_sales,
    round(sum(profit), 2) AS total_profit,
    sum(order_quantity)::BIGINT AS total_quantity
FROM silver
GROUP BY product_category
ORDER BY total_sales DESC, product_category NULLS FIRST
