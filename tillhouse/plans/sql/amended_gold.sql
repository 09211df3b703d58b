-- Gold in long form, given the deliveries and corrections from before the instant in `cutoff`.
WITH newest AS (
    WITH correction_lines AS (
        SELECT * FROM main.correction_lines WHERE epoch(issued_at) < (SELECT * FROM cutoff)
    )
    $newest_corrections
),
bronze_lines AS (
    SELECT *
    FROM (
        SELECT * FROM main.bronze_lines
        UNION ALL BY NAME
        SELECT DISTINCT * FROM delivery_lines WHERE epoch(received_at) < (SELECT * FROM cutoff)
    )
    ANTI JOIN newest USING (order_id)
    UNION ALL BY NAME
    SELECT * FROM newest
)
$gold_build
