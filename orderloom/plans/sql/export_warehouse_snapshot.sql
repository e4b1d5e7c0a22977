WITH months AS (SELECT order_id, strftime(created_at, '%Y-%m') AS month FROM wh_orders),
ids (table_name, period, id) AS (
    SELECT 'wh_users', 'all', user_id FROM wh_users
    UNION ALL SELECT 'wh_driver', 'all', driver_id FROM wh_driver
    UNION ALL SELECT 'wh_store', 'all', store_id FROM wh_store
    UNION ALL SELECT 'wh_payment_type', 'all', payment_type_id FROM wh_payment_type
    UNION ALL SELECT 'wh_item_category', 'all', item_category_id FROM wh_item_category
    UNION ALL SELECT 'wh_items', 'all', item_id FROM wh_items
    UNION ALL SELECT 'wh_orders', month, order_id FROM months
    UNION ALL SELECT 'wh_order_to_item', month, order_id FROM wh_order_to_item LEFT JOIN months USING (order_id)
    UNION ALL SELECT 'wh_delivery', month, driver_id FROM wh_delivery LEFT JOIN months USING (order_id)
)
SELECT table_name, coalesce(period, 'unknown') AS period, count(*) AS row_count, min(id) AS min_id, max(id) AS max_id
FROM ids
GROUP BY ALL
