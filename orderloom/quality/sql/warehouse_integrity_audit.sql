WITH foreign_keys (child_column, parent_table) AS (
    VALUES ('wh_orders.user_id', 'wh_users'),
        ('wh_orders.store_id', 'wh_store'),
        ('wh_orders.payment_type_id', 'wh_payment_type'),
        ('wh_items.item_category_id', 'wh_item_category'),
        ('wh_order_to_item.order_id', 'wh_orders'),
        ('wh_order_to_item.item_id', 'wh_items'),
        ('wh_order_to_item.item_replaced_id', 'wh_items'),
        ('wh_delivery.order_id', 'wh_orders'),
        ('wh_delivery.driver_id', 'wh_driver')
),
uses (child_column, id) AS (
    SELECT 'wh_orders.user_id', user_id FROM wh_orders
    UNION ALL SELECT 'wh_orders.store_id', store_id FROM wh_orders
    UNION ALL SELECT 'wh_orders.payment_type_id', payment_type_id FROM wh_orders
    UNION ALL SELECT 'wh_items.item_category_id', item_category_id FROM wh_items
    UNION ALL SELECT 'wh_order_to_item.order_id', order_id FROM wh_order_to_item
    UNION ALL SELECT 'wh_order_to_item.item_id', item_id FROM wh_order_to_item
    UNION ALL SELECT 'wh_order_to_item.item_replaced_id', item_replaced_id FROM wh_order_to_item
        WHERE item_replaced_id <> 0
    UNION ALL SELECT 'wh_delivery.order_id', order_id FROM wh_delivery
    UNION ALL SELECT 'wh_delivery.driver_id', driver_id FROM wh_delivery
),
parents (parent_table, id) AS (
    SELECT 'wh_users', user_id FROM wh_users
    UNION ALL SELECT 'wh_store', store_id FROM wh_store
    UNION ALL SELECT 'wh_payment_type', payment_type_id FROM wh_payment_type
    UNION ALL SELECT 'wh_item_category', item_category_id FROM wh_item_category
    UNION ALL SELECT 'wh_orders', order_id FROM wh_orders
    UNION ALL SELECT 'wh_items', item_id FROM wh_items
    UNION ALL SELECT 'wh_driver', driver_id FROM wh_driver
)
SELECT child_column, parent_table,
    (SELECT count(*) FROM uses u WHERE u.child_column = k.child_column) AS child_rows,
    (
        SELECT count(*) FROM uses u
        WHERE u.child_column = k.child_column
            AND id NOT IN (SELECT id FROM parents p WHERE p.parent_table = k.parent_table)
    ) AS orphan_rows,
    (
        SELECT count(*) FROM parents p
        WHERE p.parent_table = k.parent_table AND id NOT IN (SELECT id FROM uses u WHERE u.child_column = k.child_column)
    ) AS unused_parents
FROM foreign_keys k
