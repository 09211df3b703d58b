WITH $from_deliveries
SELECT * EXCLUDE (received_at) FROM silver
