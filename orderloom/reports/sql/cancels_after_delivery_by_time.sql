SELECT *, date_diff('microsecond', delivered_at, canceled_at) / 6e7 AS minutes_after,
    date_trunc('day', canceled_at) > delivered_at AS seen_by_date_rule
FROM (
    SELECT order_id, max(delivered_at) AS delivered_at, max(canceled_at) AS canceled_at
    FROM (${latest_order_rows})
    GROUP BY 1
)
WHERE canceled_at > delivered_at
