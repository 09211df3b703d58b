WITH $from_snapshots,
versions AS (
    SELECT snapshot_date, lag(snapshot_date) OVER (ORDER BY snapshot_date) AS older
    FROM (SELECT DISTINCT snapshot_date FROM snapshot_lines)
    QUALIFY older IS NOT NULL
),
compared AS (
    SELECT versions.snapshot_date, year, month,
        count(*) FILTER (silver.snapshot_date = older) AS old_rows,
        count(*) FILTER (silver.snapshot_date != older) AS new_rows,
        round(sum(if(silver.snapshot_date = older, sales, 0)), 2) AS old_sales,
        round(sum(if(silver.snapshot_date = older, 0, sales)), 2) AS new_sales,
        round(sum(if(silver.snapshot_date = older, profit, 0)), 2) AS old_profit,
        round(sum(if(silver.snapshot_date = older, 0, profit)), 2) AS new_profit
    FROM versions JOIN silver ON silver.snapshot_date IN (versions.snapshot_date, older)
    GROUP BY versions.snapshot_date, year, month
)
SELECT snapshot_date, year, month,
    CASE 0 WHEN old_rows THEN 'added' WHEN new_rows THEN 'removed' ELSE 'changed' END AS change,
    old_rows, new_rows, old_sales, new_sales, old_profit, new_profit,
    new_rows * 10 < old_rows * 9 AS alert
FROM compared
WHERE old_rows != new_rows OR old_sales != new_sales OR old_profit != new_profit
