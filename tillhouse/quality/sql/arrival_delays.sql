WITH $from_deliveries,
waits AS (
    SELECT order_date, make_timestamp(epoch_us(received_at))::DATE AS received_on,
        unnest([0, 1, 3, 7, 14, 30, 90, 365]) AS within_days
    FROM silver
)
SELECT date_trunc('month', received_on)::DATE AS received_month, within_days,
    count(*) FILTER (received_on - order_date <= within_days) AS lines,
    lines / count(*) AS share
FROM waits
GROUP BY received_month, within_days
