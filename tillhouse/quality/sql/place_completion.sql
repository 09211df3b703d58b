WITH $from_bronze,
states AS (
    SELECT region, city, state FROM silver WHERE state IS NOT NULL AND region IS NOT NULL
    GROUP BY region, city, state
    QUALIFY count(*) * 10 >= 9 * sum(count(*)) OVER (PARTITION BY region, city)
    UNION ALL
    SELECT NULL, city, state FROM silver WHERE state IS NOT NULL
    GROUP BY city, state
    QUALIFY count(*) * 10 >= 9 * sum(count(*)) OVER (PARTITION BY city)
),
regions AS (
    SELECT state, region FROM silver WHERE region IS NOT NULL
    GROUP BY state, region
    QUALIFY count(*) * 10 >= 9 * sum(count(*)) OVER (PARTITION BY state)
)
SELECT silver.region, silver.state, silver.city,
    coalesce(silver.region, regions.region) AS likely_region,
    coalesce(silver.state, states.state) AS likely_state,
    count(*) AS lines,
    round(sum(sales), 2) AS sales
FROM silver
LEFT JOIN states ON states.city = silver.city AND states.region IS NOT DISTINCT FROM silver.region
LEFT JOIN regions ON regions.state = coalesce(silver.state, states.state)
WHERE silver.region IS NULL OR silver.state IS NULL
GROUP BY ALL
