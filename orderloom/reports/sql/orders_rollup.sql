WITH orders AS (
    SELECT * EXCLUDE (store_id),
        if(level = 'total', NULL, date_trunc('month', created_at)::DATE) AS month,
        if(level IN ('store', 'city'), coalesce(store_city, ''), NULL) AS city,
        if(level = 'store', store_id, NULL) AS store_id
    FROM (SELECT *, unnest(['store', 'city', 'month', 'total']) AS level FROM (${order_details}))
),
totals AS (
    SELECT level, month, city, store_id, count(*) AS order_count, count(DISTINCT user_id) AS buyers,
        count(paid_at) AS paid, coalesce(sum(turnover), 0) AS sold, coalesce(sum(revenue), 0) AS earned,
        sum(delivery_cost) AS spent
    FROM orders
    GROUP BY ALL
)
SELECT level, month, city, store_id, order_count, buyers,
    (
        SELECT count(DISTINCT driver_id) FROM orders o JOIN wh_delivery d USING (order_id)
        WHERE d.delivered_at IS NOT NULL AND o.level = t.level AND o.month IS NOT DISTINCT FROM t.month
            AND o.city IS NOT DISTINCT FROM t.city AND o.store_id IS NOT DISTINCT FROM t.store_id
    ) AS active_couriers,
    sold::DECIMAL(18, 2) AS turnover, earned::DECIMAL(18, 2) AS revenue, (earned - spent)::DECIMAL(18, 2) AS profit,
    (if(paid = 0, 0, trunc(earned * 1000)::HUGEINT // paid) * 0.001)::DECIMAL(18, 2) AS avg_check
FROM totals t
