WITH $from_bronze,
days AS (
    SELECT product_name, order_date, sum(order_quantity)::BIGINT AS quantity, sum(sales) AS sales
    FROM silver
    GROUP BY product_name, order_date
)
SELECT today.product_name, today.order_date, today.quantity,
    (sum(past.quantity) FILTER (today.order_date - past.order_date < 7))::BIGINT AS quantity_7d,
    sum(past.quantity)::BIGINT AS quantity_28d,
    round(sum(past.sales), 2) AS sales_28d
FROM days today
JOIN days past
    ON past.product_name = today.product_name
    AND today.order_date - past.order_date BETWEEN 0 AND 27
GROUP BY today.product_name, today.order_date, today.quantity
