WITH $from_bronze,
marked AS (
    SELECT *, max(order_date) OVER (PARTITION BY customer_name) < DATE '2023-01-01' AS inactive
    FROM silver
)
SELECT year,
    count(*) AS lines,
    count(*) FILTER (inactive) AS anonymous_lines,
    count(DISTINCT customer_name) AS customers,
    count(DISTINCT customer_name) FILTER (inactive) AS anonymous_customers,
    round(sum(sales), 2) AS sales
FROM marked GROUP BY year
