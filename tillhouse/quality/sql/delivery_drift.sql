WITH raw AS (
    SELECT * FROM bronze_lines UNION ALL BY NAME SELECT DISTINCT * FROM delivery_lines
),
$cleaning,
traits AS (
    SELECT delivery_id IS NOT NULL AS is_recent,
        unnest(['customer_segment', 'product_category', 'region', 'state', 'order_quantity',
                'discount_percent', 'sales_digits']) AS trait,
        unnest([customer_segment, product_category, region, state, order_quantity::VARCHAR,
                round_even(discount * 100, 0)::INTEGER::VARCHAR,
                length(try_cast(floor(sales) AS BIGINT)::VARCHAR)::VARCHAR]) AS value
    FROM silver
),
shifts AS (
    SELECT trait, value,
        count(*) FILTER (is_recent) / (SELECT count(delivery_id) FROM silver)
            - count(*) FILTER (NOT is_recent) / (SELECT count(*) - count(delivery_id) FROM silver)
            AS shift
    FROM traits
    WHERE (SELECT count(DISTINCT delivery_id IS NULL) FROM silver) = 2
    GROUP BY trait, value
)
SELECT trait, sum(abs(shift)) / 2 AS distance,
    first(value ORDER BY abs(shift) DESC, value NULLS FIRST) AS top_value,
    first(shift ORDER BY abs(shift) DESC, value NULLS FIRST) AS top_shift
FROM shifts
GROUP BY trait
