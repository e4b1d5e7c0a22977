SELECT first_store AS store_id, isodow(first_time)::INT AS weekday, hour(first_time)::INT AS hour,
    count(DISTINCT order_id) AS orders_created,
    count(DISTINCT order_id) FILTER (paid_at IS NOT NULL) AS orders_paid,
    count(DISTINCT order_id) FILTER (delivery_started_at IS NOT NULL) AS orders_started,
    count(DISTINCT order_id) FILTER (delivered_at IS NOT NULL) AS orders_delivered,
    count(DISTINCT order_id) FILTER (canceled_at IS NOT NULL) AS orders_canceled
FROM (
    SELECT *, first_value(store_id) OVER own AS first_store, first_value(created_at) OVER own AS first_time
    FROM order_feed
    WHERE order_id IS NOT NULL AND store_id IS NOT NULL AND created_at IS NOT NULL
    WINDOW own AS (PARTITION BY order_id ORDER BY created_at, store_id)
)
GROUP BY 1, 2, 3
