WITH $from_bronze
$labelled_best_sellers
ORDER BY year, month, ranking
