WITH feed AS (${feed_without_nan}),
sightings (table_name, key_text, file_name, version) AS (
    SELECT 'wh_users', user_id::VARCHAR, file_name, dense_rank() OVER (ORDER BY user_phone) FROM feed
    UNION SELECT 'wh_driver', driver_id, file_name, dense_rank() OVER (ORDER BY driver_phone) FROM feed
    UNION SELECT 'wh_store', store_id, file_name, dense_rank() OVER (ORDER BY store_address) FROM feed
    UNION SELECT 'wh_items', item_id, file_name,
        dense_rank() OVER (ORDER BY item_title, item_category, item_price) FROM feed
    UNION SELECT 'wh_order_to_item', order_id || ':' || item_id, file_name,
        dense_rank() OVER (ORDER BY item_quantity, item_canceled_quantity, item_discount, item_replaced_id) FROM feed
    UNION SELECT 'wh_delivery', driver_id || ':' || order_id, file_name,
        dense_rank() OVER (ORDER BY delivery_started_at, delivered_at) FROM feed
    UNION SELECT 'wh_orders', order_id, file_name,
        dense_rank() OVER (ORDER BY user_id, store_id, address_text, payment_type, order_discount, delivery_cost,
            created_at, paid_at, canceled_at, order_cancellation_reason) FROM feed
)
SELECT table_name, key_text, count(DISTINCT version) AS versions, count(DISTINCT file_name) AS file_count,
    max(in_file) > 1 AS within_file
FROM (SELECT *, count(*) OVER (PARTITION BY table_name, key_text, file_name) AS in_file FROM sightings)
WHERE key_text IS NOT NULL
GROUP BY 1, 2
HAVING versions > 1
