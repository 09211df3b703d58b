WITH $from_bronze
$headline_figures
