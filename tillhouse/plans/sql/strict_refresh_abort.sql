WITH oldest AS (
    WITH raw AS (
        SELECT * FROM snapshot_lines
        WHERE snapshot_date = (SELECT min(snapshot_date) FROM snapshot_lines)
    ),
    $cleaning
    $inventory
),
newest AS ($refresh_restart),
strict AS (
    WITH $from_snapshots
    SELECT count(*) > 0 AS failed
    FROM judged
    WHERE snapshot_date = (SELECT max(snapshot_date) FROM snapshot_lines)
        AND is_clean AND ship_date IS NULL AND source.ship_date IS NOT NULL
)
SELECT 1 AS run_no, table_name, false AS failed, row_count, total_sales FROM oldest
UNION ALL
SELECT 2, table_name, true, row_count, total_sales FROM oldest WHERE (SELECT failed FROM strict)
UNION ALL
SELECT 2, table_name, false, row_count, total_sales FROM newest
WHERE NOT (SELECT failed FROM strict)
UNION ALL
SELECT 3, table_name, false, row_count, total_sales FROM newest
