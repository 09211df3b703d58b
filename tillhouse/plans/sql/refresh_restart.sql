WITH raw AS (
    SELECT * FROM snapshot_lines
    WHERE snapshot_date = (SELECT max(snapshot_date) FROM snapshot_lines)
),
$cleaning
$inventory
