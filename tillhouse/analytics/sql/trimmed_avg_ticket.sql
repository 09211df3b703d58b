WITH RECURSIVE $from_bronze,
remaining AS (
    SELECT product_category, sales, 0 AS step FROM silver WHERE isfinite(sales)
    UNION ALL
    SELECT product_category, sales, step + 1
    FROM (
        SELECT *,
            abs(sales - avg(sales) OVER category)
                > 3 * stddev_pop(sales) OVER category + 1e-9 AS is_extreme
        FROM remaining
        WINDOW category AS (PARTITION BY product_category)
    )
    QUALIFY bool_or(is_extreme) OVER (PARTITION BY product_category) AND NOT is_extreme
),
steps AS (
    SELECT product_category, step, count(*) AS n, avg(sales) AS mean, max(sales) AS largest
    FROM remaining
    GROUP BY product_category, step
)
SELECT product_category, arg_min(n, step) AS lines, arg_max(n, step) AS kept_lines,
    max(step) AS rounds, arg_min(mean, step) AS average_ticket,
    arg_max(mean, step) AS trimmed_ticket, arg_max(largest, step) AS max_kept
FROM steps
GROUP BY product_category
