WITH $from_snapshots,
steps AS (
    SELECT snapshot_date AS new_date, lag(snapshot_date) OVER (ORDER BY snapshot_date) AS old_date
    FROM (SELECT DISTINCT snapshot_date FROM snapshot_lines)
    QUALIFY old_date IS NOT NULL
),
contents AS (
    SELECT snapshot_date, order_id, count(*) AS row_count,
        list_sort(list(struct_update(source, snapshot_date := 0))) AS content,
        round(sum(sales) FILTER (is_clean), 2) AS sales
    FROM judged
    WHERE order_id IS NOT NULL
    GROUP BY snapshot_date, order_id
),
older AS (SELECT * FROM contents JOIN steps ON snapshot_date = old_date),
newer AS (SELECT * FROM contents JOIN steps ON snapshot_date = new_date)
SELECT new_date AS snapshot_date, order_id,
    CASE WHEN older.content IS NULL THEN 'added' WHEN newer.content IS NULL THEN 'removed'
        ELSE 'changed' END AS change,
    coalesce(older.row_count, 0) AS old_rows, coalesce(newer.row_count, 0) AS new_rows,
    coalesce(older.sales, 0) AS old_sales, coalesce(newer.sales, 0) AS new_sales
FROM older FULL JOIN newer USING (new_date, order_id)
WHERE older.content IS DISTINCT FROM newer.content
