WITH newest AS ($newest_corrections),
raw AS (
    SELECT * FROM bronze_lines ANTI JOIN newest USING (order_id)
    UNION ALL BY NAME
    SELECT * EXCLUDE (line_no, issued_at) FROM newest
),
$cleaning
SELECT * EXCLUDE (correction_id), correction_id FROM silver
