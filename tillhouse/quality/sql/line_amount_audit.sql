WITH $from_bronze,
amounts AS (
    SELECT *, round(sales * 100) AS charged,
        round_even(order_quantity * unit_price * (1 - discount) * 100, 0) AS implied
    FROM silver
)
SELECT order_id, order_date, customer_name, product_name, order_quantity, unit_price, discount,
    sales,
    if(isfinite(charged - implied), implied / 100, NULL) AS implied_sales,
    if(isfinite(charged - implied), (charged - implied) / 100, NULL) AS excess_sales,
    CASE
        WHEN NOT (isfinite(charged) AND isfinite(implied)) THEN 'unverifiable'
        WHEN charged > implied THEN 'too_high'
        WHEN discount = 0 AND charged >= implied / 2 THEN 'discount_lost'
        ELSE 'too_low'
    END AS verdict
FROM amounts
WHERE NOT abs(charged - implied) <= 1
