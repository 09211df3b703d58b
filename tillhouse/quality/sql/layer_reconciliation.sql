WITH $from_bronze
SELECT year, month, count(*) AS bronze_rows,
    count(*) FILTER (NOT is_clean) AS rejected_rows,
    count(*) FILTER (is_clean) AS silver_rows,
    round(sum(if(isfinite(sales), sales, 0)), 2) AS bronze_sales,
    round(sum(if(isfinite(sales) AND NOT is_clean, sales, 0)), 2) AS rejected_sales,
    round(sum(if(is_clean, sales, 0)), 2) AS gold_sales
FROM judged
GROUP BY year, month
