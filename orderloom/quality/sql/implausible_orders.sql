WITH findings (order_id, finding) AS (
    SELECT order_id, 'no_lines' FROM wh_orders ANTI JOIN wh_order_to_item USING (order_id)
    UNION ALL SELECT order_id, 'no_delivery' FROM wh_orders ANTI JOIN wh_delivery USING (order_id)
    UNION ALL SELECT order_id, 'paid_before_created' FROM wh_orders WHERE paid_at < created_at
    UNION ALL SELECT order_id, 'reason_without_cancel' FROM wh_orders
        WHERE order_cancellation_reason IS NOT NULL AND canceled_at IS NULL
    UNION ALL SELECT DISTINCT order_id, 'delivered_unpaid' FROM wh_orders JOIN wh_delivery USING (order_id)
        WHERE delivered_at IS NOT NULL AND paid_at IS NULL AND canceled_at IS NULL
    UNION ALL SELECT order_id, 'negative_quantity' FROM wh_order_to_item WHERE item_quantity < 0
    UNION ALL SELECT order_id, 'over_canceled' FROM wh_order_to_item
        WHERE item_canceled_quantity > greatest(item_quantity, 0)
    UNION ALL SELECT order_id, 'delivered_before_start' FROM wh_delivery WHERE delivered_at < delivery_started_at
)
SELECT order_id, finding, store_id, count(*) AS occurrences
FROM findings JOIN wh_orders USING (order_id)
GROUP BY ALL
