WITH $from_exports
$inventory
UNION ALL
SELECT 'dashboard', count(*), NULL FROM ($chart_points)
