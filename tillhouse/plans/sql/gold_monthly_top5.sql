WITH $from_bronze
$monthly_best_sellers
ORDER BY year, month, ranking
