-- The dashboard's points over `silver`.
SELECT chart, NULL::VARCHAR AS series,
    (row_number() OVER (
        PARTITION BY chart ORDER BY round(sum(sales), 2) DESC, label NULLS FIRST
    ))::INTEGER AS position,
    label, round(sum(sales), 2) AS value
FROM (
    SELECT sales,
        unnest(['category', 'subcategory', 'state', 'region', 'segment', 'city']) AS chart,
        unnest([product_category, product_sub_category, state, region, customer_segment, city])
            AS label
    FROM silver
)
GROUP BY chart, label
QUALIFY chart != 'city' OR position <= 20
UNION ALL
SELECT 'year', NULL, year, year::VARCHAR, round(sum(sales), 2) FROM silver GROUP BY year
UNION ALL
SELECT 'month', year::VARCHAR, month, month::VARCHAR, round(sum(sales), 2)
FROM silver
GROUP BY year, month
UNION ALL
SELECT 'top5', year || ' ' || mes, ranking, top, cantidad_vendida FROM ($labelled_best_sellers)
UNION ALL
SELECT 'kpis', NULL, unnest([1, 2, 3, 4, 5, 6]),
    unnest(['total_sales', 'total_profit', 'units_sold', 'customers', 'orders', 'average_ticket']),
    unnest([total_sales, total_profit, units_sold, customers, orders, average_ticket])
FROM ($headline_figures)
