-- The items of which an order took more than was struck off.
SELECT order_id, item_id FROM wh_order_to_item WHERE item_quantity > item_canceled_quantity
