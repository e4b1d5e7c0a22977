SELECT store_id, week_start, n AS order_count, list_avg(sorted) AS mean_minutes,
    sorted[(n * 50 + 99) // 100] AS p50_minutes,
    sorted[(n * 90 + 99) // 100] AS p90_minutes,
    sorted[(n * 99 + 99) // 100] AS p99_minutes,
    slow_orders
FROM (
    SELECT store_id, date_trunc('week', created_at)::DATE AS week_start, count(*) AS n,
        list(duration ORDER BY duration) AS sorted, count(*) FILTER (duration > 60) AS slow_orders
    FROM (SELECT *, date_diff('microsecond', started_at, delivered_at) / 6e7 AS duration FROM (${order_details}))
    WHERE duration >= 0
    GROUP BY 1, 2
)
