WITH quarantine AS ($silver_quarantine),
raw AS (
    SELECT * REPLACE (
        regexp_replace(regexp_replace(order_date,
            '^\s*(\d\d?)/(\d\d?)/(\d{4})\s*$', '\3-\1-\2'),
            '^\s*(\d\d?)\.(\d\d?)\.(\d{4})\s*$', '\3-\2-\1') AS order_date,
        regexp_replace(order_quantity, '^\s*(\d+)\.0+\s*$', '\1') AS order_quantity,
        regexp_replace(regexp_replace(discount,
            '^\s*(\d+(\.\d+)?)%\s*$', '\1e-2'), '^\s*(-?\d+),(\d\d?)\s*$', '\1.\2') AS discount,
        regexp_replace(regexp_replace(sales,
            '^\s*\$(\d+(\.\d+)?)\s*$', '\1'), '^\s*(-?\d+),(\d\d?)\s*$', '\1.\2') AS sales,
        regexp_replace(regexp_replace(profit,
            '^\s*\$(\d+(\.\d+)?)\s*$', '\1'), '^\s*(-?\d+),(\d\d?)\s*$', '\1.\2') AS profit,
        regexp_replace(regexp_replace(shipping_cost,
            '^\s*\$(\d+(\.\d+)?)\s*$', '\1'), '^\s*(-?\d+),(\d\d?)\s*$', '\1.\2') AS shipping_cost,
        regexp_replace(regexp_replace(unit_price,
            '^\s*\$(\d+(\.\d+)?)\s*$', '\1'), '^\s*(-?\d+),(\d\d?)\s*$', '\1.\2') AS unit_price
    )
    FROM quarantine
),
$cleaning
SELECT first_rule, count(*) AS rejected, count(*) FILTER (is_clean) AS recovered,
    round(sum(if(is_clean, sales, 0)), 2) AS recovered_sales
FROM judged
GROUP BY first_rule
