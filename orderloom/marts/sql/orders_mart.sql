WITH days AS (
    SELECT created_at AS dt, store_id, store_city, store_name,
        sum(turnover) AS sold, sum(revenue) AS earned, sum(revenue - delivery_cost) AS kept, sum(delivery_cost) AS spent,
        count(*) AS orders_created,
        count(paid_at) AS paid,
        count(delivered_at) AS orders_delivered,
        count(canceled_at) AS orders_canceled,
        count(*) FILTER (canceled_at::TIMESTAMP > delivered_at) AS cancels_after_delivery,
        count(canceled_at) FILTER (order_cancellation_reason IN ('Ошибка приложения', 'Проблемы с оплатой'))
            AS cancels_service_side,
        count(DISTINCT user_id) AS buyers,
        count(*) FILTER (couriers > 1) AS orders_with_driver_change
    FROM (${order_details})
    WHERE sold_lines > 0
    GROUP BY ALL
)
SELECT dt, year(dt)::INT AS year, month(dt)::INT AS month, day(dt)::INT AS day,
    store_city AS city, store_id, store_name,
    sold::DECIMAL(15, 2) AS turnover, earned::DECIMAL(15, 2) AS revenue,
    kept::DECIMAL(15, 2) AS profit, spent::DECIMAL(15, 2) AS delivery_cost,
    orders_created, orders_delivered, orders_canceled, cancels_after_delivery, cancels_service_side, buyers,
    (if(paid = 0, 0, trunc(earned * 1000)::HUGEINT // paid) * 0.001)::DECIMAL(15, 2) AS avg_check,
    (orders_created // buyers)::DECIMAL(10, 2) AS orders_per_buyer,
    (if(buyers = 0, 0, trunc(earned * 1000)::HUGEINT // buyers) * 0.001)::DECIMAL(15, 2) AS revenue_per_buyer,
    orders_with_driver_change,
    (
        SELECT count(DISTINCT driver_id)
        FROM wh_delivery JOIN wh_orders o USING (order_id) JOIN wh_store USING (store_id)
        WHERE o.created_at = days.dt AND o.store_id = days.store_id AND delivered_at IS NOT NULL
    ) AS active_couriers
FROM days
