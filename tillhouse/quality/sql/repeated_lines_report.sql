WITH raw AS (SELECT *, count(*) AS copies FROM bronze_lines GROUP BY ALL),
$cleaning
SELECT order_id, order_date, customer_name, product_name, copies,
    order_quantity * (copies - 1) AS excess_quantity,
    round(sales * (copies - 1), 2) AS excess_sales
FROM silver
WHERE copies > 1
