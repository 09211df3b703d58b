WITH $from_deliveries
$headline_figures
