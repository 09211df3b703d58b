WITH $from_bronze
SELECT product_sub_category,
    round(sum(sales), 2) AS total_sales,
    round(sum(profit), 2) AS total_profit,
    sum(order_quantity)::BIGINT AS quantity
FROM silver
GROUP BY product_sub_category
ORDER BY total_sales DESC, product_sub_category NULLS FIRST
