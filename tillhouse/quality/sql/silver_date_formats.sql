WITH styled AS (
    SELECT *,
        CASE
            WHEN regexp_full_match(order_date, '\s*\d\d?/\d\d?/\d{4}\s*') THEN 'us'
            WHEN regexp_full_match(order_date, '\s*\d\d?\.\d\d?\.\d{4}\s*') THEN 'dotted'
            ELSE 'iso'
        END AS date_style
    FROM bronze_lines
),
raw AS (
    SELECT * REPLACE (
        CASE date_style
            WHEN 'us' THEN regexp_replace(order_date, '(\d+)/(\d+)/(\d+)', '\3-\1-\2')
            WHEN 'dotted' THEN regexp_replace(order_date, '(\d+)\.(\d+)\.(\d+)', '\3-\2-\1')
            ELSE order_date
        END AS order_date
    )
    FROM styled
),
$cleaning
SELECT year, month, date_style, count(*) AS lines,
    round(sum(sales), 2) AS sales, round(sum(profit), 2) AS profit
FROM silver
GROUP BY year, month, date_style
