WITH orders AS (
    SELECT user_id, week, min(week) OVER (PARTITION BY user_id) AS cohort_week
    FROM (SELECT user_id, date_trunc('week', created_at)::DATE AS week FROM wh_orders WHERE canceled_at IS NULL)
),
calendar AS (
    SELECT cohort_week, count(DISTINCT user_id) AS cohort_size,
        unnest(generate_series(cohort_week, (SELECT max(week) FROM orders), INTERVAL 7 DAY))::DATE AS week
    FROM orders
    GROUP BY 1
)
SELECT cohort_week, ((week - cohort_week) // 7)::INT AS weeks_since, cohort_size,
    count(DISTINCT user_id) AS active_buyers, count(user_id) AS order_count, active_buyers / cohort_size AS retention
FROM calendar LEFT JOIN orders USING (cohort_week, week)
GROUP BY 1, 2, 3
