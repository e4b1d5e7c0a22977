SELECT date_trunc('week', created_at)::DATE AS week_start, store_id, reason,
    reason IN ('Ошибка приложения', 'Проблемы с оплатой') AS service_side, count(*) AS canceled_orders,
    coalesce(sum(turnover), 0)::DECIMAL(18, 2) AS canceled_turnover,
    coalesce(sum(revenue), 0)::DECIMAL(18, 2) AS paid_turnover
FROM (SELECT *, coalesce(order_cancellation_reason, '') AS reason FROM (${order_details}))
WHERE canceled_at IS NOT NULL
GROUP BY ALL
