WITH best AS (SELECT *, make_date(year, month, 1) AS month_start FROM ($gold_monthly_top5)),
marked AS (
    SELECT *,
        lag(month_start) OVER (PARTITION BY product_name ORDER BY month_start)
            IS DISTINCT FROM month_start - INTERVAL 1 MONTH AS starts_streak
    FROM best
),
numbered AS (
    SELECT *,
        sum(starts_streak::INTEGER) OVER (PARTITION BY product_name ORDER BY month_start) AS streak
    FROM marked
)
SELECT product_name, min(month_start) AS first_month, max(month_start) AS last_month,
    count(*)::INTEGER AS months, min(ranking) AS best_ranking,
    sum(cantidad_vendida)::BIGINT AS quantity
FROM numbered
GROUP BY product_name, streak
