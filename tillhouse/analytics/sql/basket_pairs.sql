WITH $from_bronze,
$shared_orders
SELECT *, orders_both / orders_a AS confidence,
    orders_both * (SELECT n FROM basket_count) / (orders_a * orders_b) AS lift
FROM pairs
