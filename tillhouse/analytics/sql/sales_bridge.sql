WITH $from_bronze,
years AS (
    SELECT product_category, product_name, year,
        sum(order_quantity)::DOUBLE AS units, round(sum(sales) * 100) AS cents
    FROM silver
    WHERE isfinite(sales)
    GROUP BY product_category, product_name, year
),
products AS (
    SELECT coalesce(this.product_category, prior.product_category) AS product_category,
        coalesce(this.year, prior.year + 1) AS year,
        prior.cents AS old_cents, this.cents AS new_cents,
        round_even((this.units - prior.units) * prior.cents / prior.units, 0) AS volume
    FROM years this
    FULL JOIN years prior
        ON prior.product_category IS NOT DISTINCT FROM this.product_category
        AND prior.product_name = this.product_name AND prior.year + 1 = this.year
)
SELECT product_category, year,
    coalesce(sum(old_cents), 0) / 100 AS previous_sales,
    coalesce(sum(volume), 0) / 100 AS volume_effect,
    coalesce(sum(new_cents - old_cents - volume), 0) / 100 AS price_effect,
    coalesce(sum(new_cents) FILTER (old_cents IS NULL), 0) / 100 AS new_products,
    coalesce(-sum(old_cents) FILTER (new_cents IS NULL), 0) / 100 AS lost_products,
    coalesce(sum(new_cents), 0) / 100 AS sales
FROM products
WHERE year IN (SELECT year FROM years WHERE cents > 0)
    AND year IN (SELECT year + 1 FROM years WHERE cents > 0)
GROUP BY product_category, year
