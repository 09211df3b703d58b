SELECT round(sum(sales), 2) AS total_sales,
    round(sum(profit), 2) AS total_profit,
    sum(order_quantity)::BIGINT AS units_sold,
    count(DISTINCT customer_name) AS customers,
    count(DISTINCT order_id) AS orders,
    round(avg(sales), 2) AS average_ticket
FROM silver
