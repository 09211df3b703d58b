$gold_city
LIMIT 20
