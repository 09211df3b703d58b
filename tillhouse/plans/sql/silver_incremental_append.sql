WITH $from_deliveries
SELECT delivery_id, line_no, order_id, order_date, customer_name, product_name, order_quantity,
    sales, profit, if(received_at < TIMESTAMPTZ '2026-02-15 00:00:00+00', 1, 2) AS load_run
FROM silver
