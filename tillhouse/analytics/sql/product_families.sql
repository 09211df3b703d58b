WITH RECURSIVE $from_bronze,
$shared_orders,
linked AS (
    SELECT unnest([product_a, product_b]) AS product_name, unnest([product_b, product_a]) AS partner
    FROM pairs
    WHERE orders_both * 20 >= orders_a + orders_b - orders_both
),
reachable AS (
    SELECT product_name AS origin, product_name FROM products
    UNION
    SELECT origin, partner FROM reachable JOIN linked USING (product_name)
)
SELECT origin AS product_name, min(product_name) AS family, count(*) AS family_size,
    (SELECT count(*) FROM linked WHERE linked.product_name = origin) AS links
FROM reachable
GROUP BY origin
