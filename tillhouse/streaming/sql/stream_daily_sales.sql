WITH $from_deliveries
SELECT order_date, region,
    count(*) FILTER (NOT late) AS lines,
    round(sum(if(late, 0, sales)), 2) AS sales,
    round(sum(if(late, 0, profit)), 2) AS profit,
    count(*) FILTER (late) AS late_lines,
    round(sum(if(late, sales, 0)), 2) AS late_sales
FROM (SELECT *, make_timestamp(epoch_us(received_at))::DATE - order_date > 7 AS late FROM silver)
GROUP BY order_date, region
