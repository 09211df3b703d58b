WITH $from_snapshots
SELECT year, month, snapshot_date, count(*) AS lines,
    round(sum(sales), 2) AS sales, round(sum(profit), 2) AS profit
FROM silver
WHERE snapshot_date = if(
    year = 2025 AND month >= 10,
    (SELECT max(snapshot_date) FROM snapshot_lines),
    (SELECT min(snapshot_date) FROM snapshot_lines)
)
GROUP BY year, month, snapshot_date
