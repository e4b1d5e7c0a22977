WITH orders AS (
    SELECT *, min(created_at) OVER (PARTITION BY city, user_id) AS first_day
    FROM (SELECT coalesce(store_city, '') AS city, user_id, created_at FROM wh_orders LEFT JOIN wh_store USING (store_id))
),
calendar AS (
    SELECT city,
        unnest(generate_series(min(created_at), (SELECT max(created_at) FROM orders), INTERVAL 1 DAY))::DATE AS dt
    FROM orders
    GROUP BY 1
)
SELECT city, dt,
    count(DISTINCT user_id) FILTER (created_at = dt) AS buyers_1d,
    count(DISTINCT user_id) FILTER (dt - created_at BETWEEN 0 AND 6) AS buyers_7d,
    count(DISTINCT user_id) FILTER (dt - created_at BETWEEN 0 AND 27) AS buyers_28d,
    count(DISTINCT user_id) FILTER (first_day = dt) AS new_buyers
FROM calendar JOIN orders USING (city)
GROUP BY 1, 2
