-- Per order and item, the latest line whose replacement, if any, is known. Nulls sort last, so they lose ties.
WITH offers AS (${offered_lines}),
winners AS (
    SELECT order_id, item_id, item_quantity, item_canceled_quantity, item_discount, item_replaced_id
    FROM offers
    QUALIFY 1 = row_number() OVER (
        PARTITION BY order_id, item_id
        ORDER BY landed_at DESC, file_name DESC, item_quantity DESC, item_canceled_quantity DESC, item_discount DESC,
            item_replaced_id DESC)
)
SELECT * FROM winners
UNION ALL
SELECT * FROM wh_order_to_item ANTI JOIN winners USING (order_id, item_id)
