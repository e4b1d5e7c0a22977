WITH calendar AS (
    SELECT store_id,
        unnest(generate_series(min(created_at), (SELECT max(created_at) FROM wh_orders), INTERVAL 1 DAY))::DATE
            AS created_at
    FROM wh_orders
    GROUP BY 1
),
daily AS (
    SELECT store_id, created_at AS dt, count(order_id) AS orders,
        count(canceled_at) FILTER (order_cancellation_reason IN ('Ошибка приложения', 'Проблемы с оплатой'))
            AS service_cancels
    FROM calendar LEFT JOIN wh_orders USING (store_id, created_at)
    GROUP BY ALL
)
SELECT store_id, dt, metric, observed, avg(observed) OVER earlier AS baseline,
    (observed - avg(observed) OVER earlier) / greatest(stddev_pop(observed) OVER earlier, 1) AS score
FROM daily UNPIVOT (observed FOR metric IN (orders, service_cancels))
WINDOW earlier AS (PARTITION BY store_id, metric ORDER BY dt ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING)
QUALIFY count(*) OVER earlier = 28 AND round(abs(score), 6) > 3
