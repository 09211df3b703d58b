raw AS (SELECT * FROM bronze_lines),
$cleaning
