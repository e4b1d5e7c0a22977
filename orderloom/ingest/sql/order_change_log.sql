WITH winning_files AS (
    SELECT order_id, last(file_name ORDER BY landed_at, file_name) AS file_name FROM (${accepted_rows}) GROUP BY 1
)
SELECT order_id, if(o.created_at IS NULL, 'insert', 'update') AS change_type,
    CASE WHEN change_type = 'update' THEN concat_ws(',',
        if(o.created_at IS DISTINCT FROM n.created_at, 'created_at', NULL),
        if(o.paid_at IS DISTINCT FROM n.paid_at, 'paid_at', NULL),
        if(o.canceled_at IS DISTINCT FROM n.canceled_at, 'canceled_at', NULL),
        if(o.order_discount IS DISTINCT FROM n.order_discount, 'order_discount', NULL),
        if(o.order_cancellation_reason IS DISTINCT FROM n.order_cancellation_reason, 'order_cancellation_reason', NULL),
        if(o.delivery_city IS DISTINCT FROM n.delivery_city, 'delivery_city', NULL),
        if(o.address_text IS DISTINCT FROM n.address_text, 'address_text', NULL),
        if(o.delivery_cost IS DISTINCT FROM n.delivery_cost, 'delivery_cost', NULL),
        if(o.user_id IS DISTINCT FROM n.user_id, 'user_id', NULL),
        if(o.store_id IS DISTINCT FROM n.store_id, 'store_id', NULL),
        if(o.payment_type_id IS DISTINCT FROM n.payment_type_id, 'payment_type_id', NULL)
    ) END AS changed_columns,
    file_name, n.created_at, n.store_id
FROM (${upsert_orders}) n JOIN winning_files USING (order_id) LEFT JOIN wh_orders o USING (order_id)
WHERE changed_columns IS DISTINCT FROM ''
