$gold_products
LIMIT 10
