WITH files AS (SELECT file_name FROM order_feed UNION SELECT file_name FROM landing_files),
distinct_rows AS (SELECT * EXCLUDE (landed_at), count(*) AS copies FROM order_feed GROUP BY ALL)
SELECT file_name, coalesce(sum(copies), 0)::BIGINT AS row_count, count(copies) AS distinct_rows,
    count(DISTINCT user_id) AS user_count,
    count(DISTINCT driver_id) AS driver_count,
    count(DISTINCT store_id) AS store_count,
    count(DISTINCT order_id) AS order_count,
    count(DISTINCT item_id) AS item_count,
    count(DISTINCT payment_type) AS payment_type_count,
    count(DISTINCT item_category) AS category_count,
    count(DISTINCT order_id || ':' || item_id) AS line_count,
    count(DISTINCT driver_id || ':' || order_id) AS delivery_count
FROM files LEFT JOIN distinct_rows USING (file_name)
GROUP BY 1
