SELECT driver_id, date_trunc('month', created_at)::DATE AS month, count(*) AS assigned,
    count(delivered_at) AS delivered, count(next_courier) AS handed_over, count(previous_courier) AS taken_over,
    avg(date_diff('microsecond', delivery_started_at, next_start) / 6e7) AS mean_handover_minutes
FROM (
    SELECT *, lead(driver_id) OVER legs AS next_courier, lag(driver_id) OVER legs AS previous_courier,
        lead(delivery_started_at) OVER legs AS next_start
    FROM wh_delivery JOIN wh_orders USING (order_id)
    WINDOW legs AS (PARTITION BY order_id ORDER BY delivery_started_at NULLS LAST, driver_id)
)
GROUP BY 1, 2
