WITH raw AS (
    SELECT 1 AS load_no, * FROM bronze_lines
    UNION ALL BY NAME
    SELECT DISTINCT 2 AS load_no, * FROM delivery_lines
),
$cleaning,
first_loads AS (
    SELECT *,
        min(load_no) OVER (PARTITION BY customer_name, customer_segment) AS customer_load,
        min(load_no) OVER (PARTITION BY product_name, product_category, product_sub_category)
            AS product_load,
        min(load_no) OVER (PARTITION BY region, state, city) AS place_load
    FROM silver
)
SELECT load_no, order_id, order_date, order_quantity, sales, profit,
    dense_rank() OVER (ORDER BY customer_load, customer_name, customer_segment NULLS FIRST)
        AS customer_key,
    customer_name, customer_segment,
    dense_rank() OVER (
        ORDER BY product_load, product_name, product_category NULLS FIRST,
            product_sub_category NULLS FIRST
    ) AS product_key,
    product_name, product_category, product_sub_category,
    dense_rank() OVER (ORDER BY place_load, region NULLS FIRST, state NULLS FIRST, city NULLS FIRST)
        AS place_key,
    region, state, city
FROM first_loads
