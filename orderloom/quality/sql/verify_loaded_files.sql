WITH offers AS (
    SELECT * REPLACE (created_at::DATE AS created_at, paid_at::DATE AS paid_at, canceled_at::DATE AS canceled_at)
    FROM (${sound_rows}) SEMI JOIN processed_files USING (file_name)
    WHERE suffix(file_name, '.parquet')
),
compared (file_name, table_name, ids, stored, equal) AS (
    SELECT file_name, 'wh_users', [o.user_id], s.user_id, o.user_phone = s.user_phone
    FROM offers o LEFT JOIN wh_users s USING (user_id)
    UNION ALL SELECT file_name, 'wh_driver', [o.driver_id], s.driver_id, o.driver_phone = s.driver_phone
    FROM offers o LEFT JOIN wh_driver s USING (driver_id)
    UNION ALL SELECT file_name, 'wh_store', [o.store_id], s.store_id,
        o.store_address = s.store_address AND string_split(o.store_address, ', ')[1:2] = [store_name, store_city]
    FROM offers o LEFT JOIN wh_store s USING (store_id)
    UNION ALL SELECT file_name, 'wh_items', [o.item_id], s.item_id,
        (o.item_title, o.item_price, o.item_category) IS NOT DISTINCT FROM (s.item_title, s.item_price, s.item_category)
    FROM offers o LEFT JOIN (FROM wh_items LEFT JOIN wh_item_category USING (item_category_id)) s USING (item_id)
    UNION ALL SELECT file_name, 'wh_orders', [o.order_id], s.order_id,
        (o.created_at, o.paid_at, o.canceled_at, o.order_discount, o.order_cancellation_reason, o.address_text,
            split_part(o.address_text, ', ', 1), o.delivery_cost, o.user_id, o.store_id, o.payment_type)
        IS NOT DISTINCT FROM
        (s.created_at, s.paid_at, s.canceled_at, s.order_discount, s.order_cancellation_reason, s.address_text,
            s.delivery_city, s.delivery_cost, s.user_id, s.store_id, s.payment_type)
    FROM offers o LEFT JOIN (FROM wh_orders LEFT JOIN wh_payment_type USING (payment_type_id)) s USING (order_id)
    UNION ALL SELECT file_name, 'wh_order_to_item', [o.order_id, o.item_id], s.order_id,
        (o.item_quantity, o.item_canceled_quantity, o.item_discount, o.item_replaced_id)
        IS NOT DISTINCT FROM (s.item_quantity, s.item_canceled_quantity, s.item_discount, s.item_replaced_id)
    FROM offers o LEFT JOIN wh_order_to_item s USING (order_id, item_id)
    WHERE coalesce(o.item_replaced_id, 0) IN (SELECT 0 UNION SELECT item_id FROM wh_items)
    UNION ALL SELECT file_name, 'wh_delivery', [o.driver_id, o.order_id], s.order_id,
        (o.delivery_started_at, o.delivered_at) IS NOT DISTINCT FROM (s.delivery_started_at, s.delivered_at)
    FROM offers o LEFT JOIN wh_delivery s USING (driver_id, order_id)
),
keys AS (
    SELECT file_name, table_name, count(stored) = 0 AS missing, bool_or(stored IS NOT NULL AND equal) AS equal
    FROM compared
    GROUP BY file_name, table_name, ids
)
SELECT file_name, table_name, count(*) AS key_count, count(*) FILTER (missing) AS missing_keys,
    count(*) FILTER (equal) AS equal_keys, key_count - missing_keys - equal_keys AS differing_keys
FROM keys
GROUP BY 1, 2
