SELECT created_date, (first_landed - created_date)::INT AS lag_days, count(*) AS order_count,
    count(*) FILTER (files > 1) AS resent_orders, max(last_landed - created_date)::INT AS max_settle_days
FROM (
    SELECT min(created_at)::DATE AS created_date, min(landed_at)::DATE AS first_landed,
        max(landed_at)::DATE AS last_landed, count(DISTINCT file_name) AS files
    FROM order_feed
    WHERE order_id IS NOT NULL AND created_at IS NOT NULL
    GROUP BY order_id
)
GROUP BY 1, 2
