raw AS (SELECT * FROM snapshot_lines),
$cleaning
