WITH $from_bronze,
markets AS (
    SELECT state, year, count(*) AS lines, round(sum(shipping_cost), 2) AS shipping_cost,
        count(*) FILTER (days IS NULL) AS no_ship_date,
        count(*) FILTER (days < 0) AS shipped_early,
        avg(days) FILTER (days >= 0) AS mean_days,
        list(days ORDER BY days) FILTER (days >= 0) AS sorted
    FROM (SELECT *, (ship_date - order_date)::INTEGER AS days FROM silver)
    GROUP BY state, year
)
SELECT * EXCLUDE (sorted),
    sorted[(len(sorted) + 1) // 2] AS median_days,
    sorted[(95 * len(sorted) + 99) // 100] AS p95_days
FROM markets
