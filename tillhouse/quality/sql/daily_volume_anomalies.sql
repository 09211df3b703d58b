WITH raw AS (SELECT * FROM regional_lines),
$cleaning,
observed AS (
    SELECT region, order_date, count(*) AS lines, count(*) - count(DISTINCT silver) AS copied_lines,
        count(DISTINCT order_id) AS orders, round(sum(sales), 2) AS sales
    FROM silver
    WHERE order_date < DATE '2026-01-01'
    GROUP BY region, order_date
),
expected AS (
    SELECT region, order_date + (7 * week)::INTEGER AS order_date, median(orders) AS usual_orders
    FROM observed, range(-4, 5) AS weeks(week)
    WHERE week != 0
    GROUP BY ALL
    HAVING count(*) >= 2
),
days AS (
    SELECT region, order_date, coalesce(max(lines), 0) AS lines,
        coalesce(max(copied_lines), 0) AS copied_lines, coalesce(max(orders), 0) AS orders,
        max(usual_orders) AS usual_orders, coalesce(max(sales), 0) AS sales
    FROM (SELECT * FROM observed UNION ALL BY NAME SELECT * FROM expected)
    WHERE order_date < DATE '2026-01-01'
    GROUP BY region, order_date
),
compared AS (
    SELECT *, 2 * abs(sqrt(orders + 0.375) - sqrt(usual_orders + 0.375)) AS surprise,
        1.4826 * median(if(lines > 0, surprise, NULL)) OVER (PARTITION BY region) AS spread,
        max(if(lines > 0, order_date, NULL)) OVER (PARTITION BY region ORDER BY order_date)
            AS last_sale
    FROM days
)
SELECT * EXCLUDE (surprise, spread, last_sale),
    CASE
        WHEN copied_lines >= 2 AND 4 * copied_lines >= lines THEN 'repeated'
        WHEN (surprise > 3.5 * greatest(spread, 1) AND order_date - last_sale <= 28) IS NOT TRUE
            THEN NULL
        WHEN lines = 0 THEN 'missing'
        WHEN orders < 0.7 * usual_orders THEN 'low'
        WHEN orders > 1.5 * usual_orders THEN 'high'
    END AS verdict
FROM compared
WHERE verdict IS NOT NULL
