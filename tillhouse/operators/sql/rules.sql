-- Table expressions that fill and judge the typed rows in `parsed`.
filled AS (
    SELECT * REPLACE (
        if(NOT isnan(discount), discount, 0) AS discount,
        if(NOT isnan(shipping_cost), shipping_cost, 0) AS shipping_cost,
        if(NOT isnan(profit), profit, 0) AS profit,
        if(NOT isnan(product_base_margin), product_base_margin, 0) AS product_base_margin
    ),
    year(order_date)::INTEGER AS year,
    month(order_date)::INTEGER AS month,
    quarter(order_date)::INTEGER AS quarter
    FROM parsed
),
rule_list AS (
    SELECT ['required', 'discount', 'order_quantity', 'sales', 'profit', 'unit_price',
            'shipping_cost'] AS rule_names
),
judged AS (
    SELECT *,
        [
            (customer_name IS NOT NULL AND product_name IS NOT NULL AND order_date IS NOT NULL
                AND NOT isnan(sales)) IS TRUE,
            (discount >= 0 AND discount <= 0.5) IS TRUE,
            (order_quantity > 0) IS TRUE,
            (sales > 0) IS TRUE,
            (profit >= 0) IS TRUE,
            (unit_price > 0) IS TRUE,
            (shipping_cost >= 0) IS TRUE
        ] AS passed,
        list_position(passed, false) AS rule_no,
        list_position(passed, false) IS NULL AS is_clean
    FROM filled
),
silver AS (SELECT * EXCLUDE (source, passed, rule_no, is_clean) FROM judged WHERE is_clean),
with_losses AS (
    SELECT * FROM judged
    WHERE is_clean OR (passed = [true, true, true, true, false, true, true] AND isfinite(profit))
)
