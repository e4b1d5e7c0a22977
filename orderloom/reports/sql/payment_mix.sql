SELECT month, city, payment_type, order_count, paid_orders, canceled_orders,
    order_count / sum(order_count) OVER (PARTITION BY month, city) AS order_share, revenue
FROM (
    SELECT date_trunc('month', created_at)::DATE AS month, coalesce(store_city, '') AS city,
        coalesce(payment_type, '') AS payment_type,
        count(*) AS order_count, count(paid_at) AS paid_orders, count(canceled_at) AS canceled_orders,
        coalesce(sum(revenue), 0)::DECIMAL(18, 2) AS revenue
    FROM (${order_details}) LEFT JOIN wh_payment_type USING (payment_type_id)
    GROUP BY ALL
)
