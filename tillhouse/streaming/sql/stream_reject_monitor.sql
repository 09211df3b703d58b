WITH $from_deliveries,
counted AS (
    SELECT period_start, rule_no, count(*) AS n
    FROM (
        SELECT rule_no,
            (floor(epoch(received_at) / 21600)::BIGINT - unnest([0, 1, 2, 3])) * 21600
                AS period_start
        FROM judged
    )
    GROUP BY period_start, rule_no
)
SELECT period_start, sum(n)::BIGINT AS lines,
    sum(if(rule_no IS NULL, 0, n))::BIGINT AS rejected,
    rejected / lines AS reject_rate,
    first(rule_names[rule_no] ORDER BY n DESC, rule_no) FILTER (rule_no IS NOT NULL) AS top_rule,
    rejected / lines > 0.25 AS alert
FROM counted, rule_list
GROUP BY period_start
