-- Every line of a known order, with the order's and the item's columns and exact amounts.
SELECT *,
    coalesce(item_replaced_id <> 0, false) AS replaced,
    EXISTS (
        FROM wh_order_to_item other
        WHERE other.order_id = l.order_id AND other.item_replaced_id = l.item_id AND l.item_id <> 0
    ) AS is_replacement,
    greatest(item_quantity - item_canceled_quantity, 0)::DECIMAL(20, 2) AS net,
    if(replaced, given_price, item_price) AS unit_price,
    1 - item_discount * 0.01 AS item_factor,
    1 - order_discount * 0.01 AS order_factor,
    net * item_factor * order_factor AS weight
FROM wh_order_to_item l
JOIN wh_orders USING (order_id)
LEFT JOIN wh_items USING (item_id)
LEFT JOIN (SELECT item_id AS item_replaced_id, item_price AS given_price FROM wh_items) USING (item_replaced_id)
