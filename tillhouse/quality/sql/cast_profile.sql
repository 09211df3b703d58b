WITH $from_bronze,
targets (column_name, target_type) AS (
    VALUES
        ('order_date', 'date'), ('ship_date', 'date'), ('number_of_records', 'int'),
        ('order_quantity', 'int'), ('customer_age', 'double'), ('discount', 'double'),
        ('product_base_margin', 'double'), ('profit', 'double'), ('sales', 'double'),
        ('shipping_cost', 'double'), ('unit_price', 'double')
),
cells (column_name, written, read) AS (
    SELECT 'order_date', source.order_date, order_date::VARCHAR FROM parsed
    UNION ALL
    SELECT 'ship_date', source.ship_date, ship_date::VARCHAR FROM parsed
    UNION ALL
    SELECT 'number_of_records', source.number_of_records, number_of_records::VARCHAR FROM parsed
    UNION ALL
    SELECT 'order_quantity', source.order_quantity, order_quantity::VARCHAR FROM parsed
    UNION ALL
    SELECT 'customer_age', source.customer_age, customer_age::VARCHAR FROM parsed
    UNION ALL
    SELECT 'discount', source.discount, discount::VARCHAR FROM parsed
    UNION ALL
    SELECT 'product_base_margin', source.product_base_margin, product_base_margin::VARCHAR
    FROM parsed
    UNION ALL
    SELECT 'profit', source.profit, profit::VARCHAR FROM parsed
    UNION ALL
    SELECT 'sales', source.sales, sales::VARCHAR FROM parsed
    UNION ALL
    SELECT 'shipping_cost', source.shipping_cost, shipping_cost::VARCHAR FROM parsed
    UNION ALL
    SELECT 'unit_price', source.unit_price, unit_price::VARCHAR FROM parsed
)
SELECT column_name, target_type,
    count(cells.column_name) - count(written) AS null_cells,
    count(written) - count(read) AS unreadable_cells,
    count(*) FILTER (read = 'nan') AS nan_cells,
    count(*) FILTER (read != 'nan') AS readable_cells
FROM targets LEFT JOIN cells USING (column_name)
GROUP BY column_name, target_type
