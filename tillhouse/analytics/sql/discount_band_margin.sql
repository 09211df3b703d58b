WITH $from_bronze
SELECT product_sub_category,
    list_min(list_filter([0, 10, 20, 30, 40, 50], lambda top: discount <= top / 100)) AS band,
    count(*) AS lines, sum(order_quantity)::BIGINT AS quantity,
    round(sum(sales), 2) AS sales, round(sum(profit), 2) AS profit,
    round(sum(profit), 2) / nullif(round(sum(sales), 2), 0) AS margin,
    count(*) FILTER (NOT is_clean) / count(*) AS loss_share
FROM with_losses
GROUP BY product_sub_category, band
