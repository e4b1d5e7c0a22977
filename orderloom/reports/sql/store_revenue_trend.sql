WITH daily AS (
    SELECT store_id, created_at AS dt, sum(revenue)::DECIMAL(18, 2) AS revenue FROM (${order_details}) GROUP BY ALL
),
calendar AS (
    SELECT store_id, unnest(generate_series(min(dt), max(dt), INTERVAL 1 DAY))::DATE AS dt FROM daily GROUP BY 1
)
SELECT *,
    (sum(revenue) OVER (PARTITION BY store_id ORDER BY dt ROWS 6 PRECEDING))::DECIMAL(18, 2) AS revenue_7d,
    (sum(revenue) OVER (PARTITION BY store_id, year(dt), month(dt) ORDER BY dt))::DECIMAL(18, 2) AS revenue_mtd,
    revenue / nullif(lag(revenue, 7) OVER (PARTITION BY store_id ORDER BY dt), 0) AS week_ratio
FROM (SELECT store_id, dt, coalesce(revenue, 0) AS revenue FROM calendar LEFT JOIN daily USING (store_id, dt))
