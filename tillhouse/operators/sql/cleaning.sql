-- Table expressions over the raw text rows in `raw`: `judged` has every row, read and filled, with
-- the outcome of each rule and its original columns in `source`; `silver` has the clean lines.
parsed AS (
    SELECT raw AS source, * REPLACE (
        try_cast(regexp_extract(regexp_replace(regexp_replace(order_date,
            '^\s*(\d{4})\s*$', '\1-1'), '^\s*(\d{4}-\d\d?)\s*$', '\1-1'),
            '(?s)^\s*(\d{4}-\d\d?-\d\d?)([ T].*|\s*)$', 1) AS DATE) AS order_date,
        try_cast(regexp_extract(regexp_replace(regexp_replace(ship_date,
            '^\s*(\d{4})\s*$', '\1-1'), '^\s*(\d{4}-\d\d?)\s*$', '\1-1'),
            '(?s)^\s*(\d{4}-\d\d?-\d\d?)([ T].*|\s*)$', 1) AS DATE) AS ship_date,
        try_cast(regexp_extract(number_of_records, '^\s*([+-]?\d+)\s*$', 1) AS INTEGER)
            AS number_of_records,
        try_cast(regexp_extract(order_quantity, '^\s*([+-]?\d+)\s*$', 1) AS INTEGER)
            AS order_quantity,
        try_cast(customer_age AS DOUBLE) AS customer_age,
        try_cast(discount AS DOUBLE) AS discount,
        try_cast(product_base_margin AS DOUBLE) AS product_base_margin,
        try_cast(profit AS DOUBLE) AS profit,
        try_cast(sales AS DOUBLE) AS sales,
        try_cast(shipping_cost AS DOUBLE) AS shipping_cost,
        try_cast(unit_price AS DOUBLE) AS unit_price
    )
    FROM raw
),
$rules
