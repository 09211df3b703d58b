WITH $from_bronze,
units AS (
    SELECT state, city, year, product_name, sum(order_quantity)::BIGINT AS quantity
    FROM silver
    GROUP BY state, city, year, product_name
)
SELECT state, city, year,
    (row_number() OVER (
        PARTITION BY state, city, year ORDER BY quantity DESC, product_name
    ))::INTEGER AS ranking,
    product_name, quantity,
    quantity / sum(quantity) OVER (PARTITION BY state, city, year) AS unit_share
FROM units
QUALIFY ranking <= 5
