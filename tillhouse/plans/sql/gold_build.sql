SELECT table_name, label, year, month, ranking, sales, profit, quantity, orders, customers,
    average_ticket
FROM (
    SELECT 'ventas_categoria' AS table_name, product_category AS label, total_sales AS sales,
        total_profit AS profit, total_quantity AS quantity
    FROM ($gold_category)
    UNION ALL BY NAME
    SELECT 'ventas_subcategoria' AS table_name, product_sub_category AS label,
        total_sales AS sales, total_profit AS profit, quantity
    FROM ($gold_subcategory)
    UNION ALL BY NAME
    SELECT 'ventas_estado' AS table_name, state AS label, sales, profit
    FROM ($gold_state)
    UNION ALL BY NAME
    SELECT 'ventas_ciudad' AS table_name, city AS label, sales, profit
    FROM ($gold_city)
    UNION ALL BY NAME
    SELECT 'ventas_region' AS table_name, region AS label, sales, profit
    FROM ($gold_region)
    UNION ALL BY NAME
    SELECT 'top_5_productos_mensuales' AS table_name, product_name AS label, year, month, ranking,
        cantidad_vendida AS quantity
    FROM ($gold_monthly_top5)
    UNION ALL BY NAME
    SELECT 'top_productos' AS table_name, product_name AS label, sales, profit, quantity
    FROM ($gold_products)
    UNION ALL BY NAME
    SELECT 'ventas_segmento' AS table_name, customer_segment AS label, sales, profit, orders
    FROM ($gold_segment)
    UNION ALL BY NAME
    SELECT 'ventas_anio' AS table_name, *
    FROM ($gold_year)
    UNION ALL BY NAME
    SELECT 'ventas_mes' AS table_name, *
    FROM ($gold_month)
    UNION ALL BY NAME
    SELECT 'ticket_promedio' AS table_name, *
    FROM ($gold_avg_ticket)
    UNION ALL BY NAME
    SELECT 'resumen' AS table_name, total_sales AS sales, total_profit AS profit,
        units_sold AS quantity, orders, customers
    FROM ($gold_summary)
)
