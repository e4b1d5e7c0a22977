WITH numbered AS (
    SELECT file_name, row_number() OVER (
        PARTITION BY order_id, user_id, user_phone, driver_id, driver_phone, store_id, store_address, address_text,
            payment_type, item_id, item_title, item_category, item_price, item_quantity, item_canceled_quantity,
            item_replaced_id, item_discount, order_discount, delivery_cost, created_at, paid_at, canceled_at,
            order_cancellation_reason, delivery_started_at, delivered_at
        ORDER BY landed_at, file_name) AS copy_no
    FROM (${feed_without_nan})
    WHERE suffix(file_name, '.parquet')
)
SELECT file_name, count(*) AS row_count, count(*) FILTER (copy_no = 1) AS new_rows, new_rows = 0 AS resent
FROM numbered
GROUP BY 1
