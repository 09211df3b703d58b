WITH $from_bronze,
steps AS (
    SELECT generate_subscripts(rule_names, 1)::INTEGER AS step, unnest(rule_names) AS rule
    FROM rule_list
)
SELECT step AS rule_no, rule,
    (SELECT count(*) FROM judged WHERE judged.rule_no = step) AS rejected,
    (SELECT count(*) FROM judged WHERE is_clean OR judged.rule_no > step) AS remaining
FROM steps
