WITH $from_snapshots
SELECT snapshot_date, year, month, round(sum(sales), 2) AS sales, round(sum(profit), 2) AS profit,
    count(*) AS silver_rows
FROM silver
GROUP BY snapshot_date, year, month
