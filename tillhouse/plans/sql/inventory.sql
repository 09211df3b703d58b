-- Rows and total sales of the tables that are built from `silver`.
SELECT 'ventas_limpias' AS table_name, count(*) AS row_count, round(sum(sales), 2) AS total_sales
FROM silver
UNION ALL
SELECT 'ventas_categoria', count(*), round(sum(sales), 2)
FROM (SELECT round(sum(sales), 2) AS sales FROM silver GROUP BY product_category)
UNION ALL
SELECT 'ventas_subcategoria', count(*), round(sum(sales), 2)
FROM (SELECT round(sum(sales), 2) AS sales FROM silver GROUP BY product_sub_category)
UNION ALL
SELECT 'ventas_estado', count(*), round(sum(sales), 2)
FROM (SELECT round(sum(sales), 2) AS sales FROM silver GROUP BY state)
UNION ALL
SELECT 'ventas_ciudad', count(*), round(sum(sales), 2)
FROM (SELECT round(sum(sales), 2) AS sales FROM silver GROUP BY city)
UNION ALL
SELECT 'ventas_region', count(*), round(sum(sales), 2)
FROM (SELECT round(sum(sales), 2) AS sales FROM silver GROUP BY region)
UNION ALL
SELECT 'top_productos', count(*), round(sum(sales), 2)
FROM (SELECT round(sum(sales), 2) AS sales FROM silver GROUP BY product_name)
UNION ALL
SELECT 'ventas_segmento', count(*), round(sum(sales), 2)
FROM (SELECT round(sum(sales), 2) AS sales FROM silver GROUP BY customer_segment)
UNION ALL
SELECT 'ventas_anio', count(*), round(sum(sales), 2)
FROM (SELECT round(sum(sales), 2) AS sales FROM silver GROUP BY year)
UNION ALL
SELECT 'ventas_mes', count(*), round(sum(sales), 2)
FROM (SELECT round(sum(sales), 2) AS sales FROM silver GROUP BY year, month)
UNION ALL
SELECT 'top_5_productos_mensuales', count(*), NULL FROM ($monthly_best_sellers)
UNION ALL
SELECT 'ticket_promedio', 1, NULL
UNION ALL
SELECT 'resumen', 1, round(sum(sales), 2) FROM silver
