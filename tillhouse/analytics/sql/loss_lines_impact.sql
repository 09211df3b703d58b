WITH $from_bronze
SELECT year, product_category,
    count(*) FILTER (is_clean) AS kept_lines,
    round(sum(if(is_clean, profit, 0)), 2) AS reported_profit,
    count(*) FILTER (NOT is_clean) AS loss_lines,
    round(sum(if(is_clean, 0, sales)), 2) AS dropped_sales,
    round(sum(if(is_clean, 0, profit)), 2) AS dropped_profit,
    round(sum(profit), 2) AS net_profit
FROM with_losses
GROUP BY year, product_category
