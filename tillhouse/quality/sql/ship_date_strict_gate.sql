WITH $from_deliveries
SELECT delivery_id, count(*) AS lines,
    count(*) FILTER (is_bad) AS bad_ship_dates,
    min(line_no) FILTER (is_bad) AS first_bad_line_no,
    arg_min(source.ship_date, line_no) FILTER (is_bad) AS first_bad_value,
    bad_ship_dates = 0 AS accepted,
    if(bad_ship_dates = 0, count(*) FILTER (is_clean), 0) AS stored_lines
FROM (SELECT *, source.ship_date IS NOT NULL AND ship_date IS NULL AS is_bad FROM judged)
GROUP BY delivery_id
