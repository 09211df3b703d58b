WITH $from_bronze,
months AS (
    SELECT product_category, year, quarter, month, round(sum(sales), 2) AS sales,
        sum(sales) AS unrounded
    FROM silver
    GROUP BY product_category, year, quarter, month
)
SELECT this.product_category, this.year, this.month, this.sales,
    this.sales / nullif(month_ago.sales, 0) - 1 AS month_growth,
    this.sales / nullif(year_ago.sales, 0) - 1 AS year_growth,
    round(sum(this.unrounded) OVER (
        PARTITION BY this.product_category, this.year, this.quarter ORDER BY this.month
    ), 2) AS quarter_to_date,
    round(sum(this.unrounded) OVER (
        PARTITION BY this.product_category, this.year ORDER BY this.month
    ), 2) AS year_to_date
FROM months this
LEFT JOIN months month_ago
    ON month_ago.product_category IS NOT DISTINCT FROM this.product_category
    AND month_ago.year * 12 + month_ago.month = this.year * 12 + this.month - 1
LEFT JOIN months year_ago
    ON year_ago.product_category IS NOT DISTINCT FROM this.product_category
    AND year_ago.year = this.year - 1 AND year_ago.month = this.month
