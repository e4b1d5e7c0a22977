-- A peak begins at a start or at midnight, so the deliveries under way are counted at each of those.
WITH trips AS (
    SELECT store_id, delivery_started_at AS began, delivered_at AS ended
    FROM wh_delivery JOIN wh_orders USING (order_id)
    WHERE delivered_at > delivery_started_at
),
days AS (
    FROM (SELECT *, unnest(generate_series(began::DATE, ended::DATE, INTERVAL 1 DAY)) AS day FROM trips)
    WHERE day < ended
),
counted AS (
    SELECT store_id, day, instant, count(*) AS deliveries, count(*) FILTER (began <= instant AND instant < ended) AS n
    FROM (SELECT DISTINCT store_id, day, greatest(began, day) AS instant FROM days) JOIN days USING (store_id, day)
    GROUP BY ALL
)
SELECT store_id, day::DATE AS dt, deliveries AS delivery_count, n AS peak, instant AS peak_at
FROM counted
QUALIFY row_number() OVER (PARTITION BY store_id, day ORDER BY n DESC, instant) = 1
