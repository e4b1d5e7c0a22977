-- Each order's rows in its latest file.
SELECT * FROM order_feed
WHERE order_id IS NOT NULL
QUALIFY rank() OVER (PARTITION BY order_id ORDER BY landed_at DESC, file_name DESC) = 1
