-- From each item to each other item given in its place.
SELECT item_id, item_replaced_id AS substitute_id, count(*) AS strength
FROM wh_order_to_item
WHERE item_replaced_id NOT IN (0, item_id)
GROUP BY 1, 2
