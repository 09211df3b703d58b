WITH raw AS (
    SELECT * FROM bronze_lines UNION ALL BY NAME SELECT DISTINCT * FROM delivery_lines
),
$cleaning
SELECT year, month, product_name, sum(order_quantity)::BIGINT AS quantity,
    round(sum(sales), 2) AS sales, round(sum(profit), 2) AS profit,
    CASE count(delivery_id) WHEN 0 THEN 'unchanged' WHEN count(*) THEN 'inserted' ELSE 'updated' END
        AS status
FROM silver
GROUP BY year, month, product_name
