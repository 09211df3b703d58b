WITH $from_bronze,
days AS (
    SELECT customer_name, order_date, lower(trim(customer_segment, ' ')) AS segment
    FROM silver
    WHERE customer_segment IS NOT NULL
    GROUP BY customer_name, order_date, segment
    QUALIFY row_number() OVER (
        PARTITION BY customer_name, order_date ORDER BY count(*) DESC, segment
    ) = 1
),
moves AS (
    SELECT *, lag(segment) OVER (PARTITION BY customer_name ORDER BY order_date) AS previous_segment
    FROM days
    QUALIFY segment IS DISTINCT FROM previous_segment
)
SELECT customer_name, order_date AS valid_from,
    lead(order_date) OVER (PARTITION BY customer_name ORDER BY order_date) AS valid_to,
    segment, previous_segment
FROM moves
