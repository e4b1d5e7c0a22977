WITH baskets AS (
    SELECT order_id, list(item_id || 'x' || item_quantity ORDER BY item_id) AS basket FROM wh_order_to_item GROUP BY 1
)
SELECT order_id, min(order_id) OVER twins AS original_order_id, user_id, count(*) OVER twins AS group_size,
    len(basket) AS line_count
FROM wh_orders JOIN baskets USING (order_id)
WINDOW twins AS (PARTITION BY user_id, store_id, created_at, address_text, basket)
QUALIFY order_id <> original_order_id
