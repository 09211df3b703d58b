SELECT year, month, product_name,
    sum(order_quantity)::BIGINT AS cantidad_vendida,
    (row_number() OVER (
        PARTITION BY year, month ORDER BY sum(order_quantity) DESC, product_name
    ))::INTEGER AS ranking
FROM silver
GROUP BY year, month, product_name
QUALIFY ranking <= 5
