WITH raw AS ($newest_corrections),
$cleaning,
versions AS (
    SELECT order_id, count(DISTINCT correction_id) AS corrections
    FROM correction_lines
    GROUP BY order_id
)
SELECT order_id, correction_id, corrections,
    count(*) FILTER (is_clean) AS lines,
    sum(if(is_clean, order_quantity, 0))::BIGINT AS quantity,
    round(sum(if(is_clean, sales, 0)), 2) AS sales,
    round(sum(if(is_clean, profit, 0)), 2) AS profit,
    NOT bool_or(is_clean) AS cancelled
FROM judged JOIN versions USING (order_id)
GROUP BY order_id, correction_id, corrections
