SELECT order_id, user_id, user_phone, driver_id, driver_phone, store_id, store_address, address_text, payment_type,
    item_id, item_title, item_category, item_price::DOUBLE AS item_price, item_quantity::DOUBLE AS item_quantity,
    item_canceled_quantity::DOUBLE AS item_canceled_quantity, item_replaced_id, item_discount::DOUBLE AS item_discount,
    order_discount::DOUBLE AS order_discount, delivery_cost::DOUBLE AS delivery_cost,
    created_at::TIMESTAMP AS created_at, paid_at::TIMESTAMP AS paid_at, canceled_at::TIMESTAMP AS canceled_at,
    order_cancellation_reason, delivery_started_at, delivered_at
FROM wh_orders
LEFT JOIN wh_order_to_item USING (order_id)
LEFT JOIN wh_delivery USING (order_id)
LEFT JOIN wh_users USING (user_id)
LEFT JOIN wh_driver USING (driver_id)
LEFT JOIN wh_store USING (store_id)
LEFT JOIN wh_payment_type USING (payment_type_id)
LEFT JOIN wh_items USING (item_id)
LEFT JOIN wh_item_category USING (item_category_id)
