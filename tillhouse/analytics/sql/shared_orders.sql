-- Table expressions over `silver`: baskets, their products, and pairs that share three baskets.
baskets AS (SELECT DISTINCT order_id, product_name FROM silver WHERE order_id IS NOT NULL),
basket_count AS (SELECT count(DISTINCT order_id) AS n FROM baskets),
products AS (SELECT product_name, count(*) AS orders FROM baskets GROUP BY product_name),
pairs AS (
    SELECT product_a, product_b, orders_both, a.orders AS orders_a, b.orders AS orders_b
    FROM (
        SELECT a.product_name AS product_a, b.product_name AS product_b, count(*) AS orders_both
        FROM baskets a JOIN baskets b ON a.order_id = b.order_id AND a.product_name < b.product_name
        GROUP BY product_a, product_b
        HAVING count(*) >= 3
    )
    JOIN products a ON a.product_name = product_a
    JOIN products b ON b.product_name = product_b
)
