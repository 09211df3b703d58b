WITH parsed AS (
    SELECT NULL AS source, * REPLACE (
        make_timestamp(epoch_us(order_date))::DATE AS order_date,
        try_cast(trunc(order_quantity) AS INTEGER) AS order_quantity
    )
    FROM typed_lines
),
$rules
SELECT * FROM silver
