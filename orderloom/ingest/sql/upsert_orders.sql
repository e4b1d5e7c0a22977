-- Per order, the latest file's header. Nulls sort last, so they lose ties.
WITH offers AS (
    WITH ids AS (SELECT payment_type, min(payment_type_id) AS payment_type_id FROM (${extend_payment_types}) GROUP BY 1)
    SELECT * FROM (${accepted_rows}) JOIN ids USING (payment_type)
),
winners AS (
    SELECT order_id, created_at, paid_at, canceled_at, order_discount, order_cancellation_reason,
        delivery_city, address_text, delivery_cost, user_id, store_id, payment_type_id
    FROM offers
    QUALIFY 1 = row_number() OVER (
        PARTITION BY order_id
        ORDER BY landed_at DESC, file_name DESC, created_at DESC, paid_at DESC, canceled_at DESC,
            order_discount DESC, order_cancellation_reason DESC, delivery_city DESC, address_text DESC,
            delivery_cost DESC, user_id DESC, store_id DESC, payment_type_id DESC)
)
SELECT * FROM winners
UNION ALL
SELECT * FROM wh_orders ANTI JOIN winners USING (order_id)
