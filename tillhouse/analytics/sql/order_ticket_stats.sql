WITH $from_bronze,
order_values AS (
    SELECT min(order_date) AS began, count(*) AS lines, round(sum(sales), 2) AS value
    FROM silver
    WHERE order_id IS NOT NULL
    GROUP BY order_id
)
SELECT year(began)::INTEGER AS year, month(began)::INTEGER AS month, count(*) AS orders,
    avg(lines) AS lines_per_order, avg(value) AS mean_ticket,
    list(value ORDER BY value)[(count(*) + 1) // 2] AS median_ticket,
    list(value ORDER BY value)[(9 * count(*) + 9) // 10] AS p90_ticket
FROM order_values
GROUP BY 1, 2
