raw AS (SELECT DISTINCT * FROM delivery_lines),
$cleaning
