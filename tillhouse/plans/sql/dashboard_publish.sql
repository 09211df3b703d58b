WITH $from_bronze
$chart_points
