WITH $from_bronze
SELECT product_name,
    round(sum(sales), 2) AS sales,
    sum(order_quantity)::BIGINT AS quantity,
    round(sum(profit), 2) AS profit
FROM silver
GROUP BY product_name
ORDER BY sales DESC, product_name
