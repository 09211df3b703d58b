WITH $from_bronze,
places AS (
    SELECT 3 - bit_count(grouping(region, state, city)) AS depth, region, state, city,
        round(sum(sales), 2) AS sales, round(sum(profit), 2) AS profit,
        count(DISTINCT order_id) AS orders
    FROM silver
    GROUP BY ROLLUP (region, state, city)
    HAVING count(*) > 0
)
SELECT ['total', 'region', 'state', 'city'][place.depth + 1] AS level, place.* EXCLUDE (depth),
    place.sales / nullif(parent.sales, 0) AS parent_share
FROM places place
LEFT JOIN places parent
    ON parent.depth = place.depth - 1
    AND parent.region IS NOT DISTINCT FROM if(place.depth > 1, place.region, NULL)
    AND parent.state IS NOT DISTINCT FROM if(place.depth > 2, place.state, NULL)
