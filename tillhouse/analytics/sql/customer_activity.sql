SELECT customer_name, (DATE '2026-01-01' - max(order_date))::INTEGER AS recency_days,
    count(DISTINCT order_id) AS orders, round(sum(sales), 2) AS sales
FROM silver
WHERE order_date < DATE '2026-01-01'
GROUP BY customer_name
