WITH products AS (SELECT product_name, sales, round(sales * 100) AS cents FROM ($gold_products)),
ranked AS (
    SELECT *, row_number() OVER best_first AS position, sum(cents) OVER best_first AS so_far,
        sum(cents) OVER () AS total
    FROM products
    WINDOW best_first AS (ORDER BY sales DESC, product_name)
)
SELECT product_name, sales, position, so_far / total AS cumulative_share,
    CASE
        WHEN (so_far - cents) * 100 < total * 80 THEN 'A'
        WHEN (so_far - cents) * 100 < total * 95 THEN 'B'
        ELSE 'C'
    END AS abc_class
FROM ranked
