WITH RECURSIVE $from_bronze,
$shared_orders,
occurrences AS (
    SELECT order_id, [product_name] AS names
    FROM baskets
    QUALIFY count(*) OVER (PARTITION BY product_name)
        >= greatest(5, (SELECT n FROM basket_count) / 2000)
    UNION ALL
    SELECT order_id, list_append(names, product_name)
    FROM occurrences JOIN baskets USING (order_id)
    WHERE product_name > names[-1]
    QUALIFY count(*) OVER (PARTITION BY names, product_name)
        >= greatest(5, (SELECT n FROM basket_count) / 2000)
)
SELECT names AS products, len(names)::INTEGER AS size, count(*) AS orders,
    count(*) / (SELECT n FROM basket_count) AS support
FROM occurrences
WHERE len(names) > 1
GROUP BY names
