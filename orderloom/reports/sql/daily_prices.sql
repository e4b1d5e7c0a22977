-- Per item and day, the price of the day's last order.
SELECT item_id, created_at::DATE AS day,
    last(item_price ORDER BY created_at, item_price)::VARCHAR::DECIMAL(9, 2) AS price
FROM order_feed
WHERE item_id IS NOT NULL AND created_at IS NOT NULL AND item_price BETWEEN 0 AND 9999999 AND NOT isnan(item_price)
GROUP BY 1, 2
