WITH $from_deliveries
$monthly_best_sellers
