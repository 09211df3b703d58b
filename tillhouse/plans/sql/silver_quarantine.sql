WITH $from_bronze
SELECT source.*, rule_names[rule_no] AS first_rule,
    list_filter(rule_names, lambda name, number: NOT passed[number]) AS broken_rules
FROM judged, rule_list
WHERE NOT is_clean
