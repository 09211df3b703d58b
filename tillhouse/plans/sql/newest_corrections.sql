SELECT * FROM (SELECT DISTINCT * FROM correction_lines WHERE order_id IS NOT NULL)
QUALIFY rank() OVER (PARTITION BY order_id ORDER BY issued_at DESC, correction_id DESC) = 1
