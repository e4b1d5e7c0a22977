WITH columns AS (
    SELECT column_name, column_type FROM (DESCRIBE SELECT * EXCLUDE (file_name, landed_at) FROM order_feed)
),
cells AS (
    FROM (SELECT COLUMNS(*)::VARCHAR FROM order_feed) UNPIVOT (value FOR column_name IN (COLUMNS(*)))
)
SELECT column_name,
    column_name NOT IN ('paid_at', 'canceled_at', 'order_cancellation_reason', 'item_replaced_id',
        'delivery_started_at', 'delivered_at') AS required,
    (SELECT count(*) FROM order_feed) AS row_count,
    (SELECT count(*) FROM order_feed) - filled AS null_rows,
    nan_rows, blank_rows, distinct_values,
    if(required, (SELECT count(*) FROM order_feed) - filled + nan_rows, 0) AS violations
FROM (
    SELECT column_name, count(value) AS filled,
        count(*) FILTER (column_type = 'DOUBLE' AND value LIKE '%nan') AS nan_rows,
        count(*) FILTER (replace(value, ' ', '') = '') AS blank_rows,
        count(DISTINCT CASE WHEN column_type <> 'DOUBLE' THEN value
            WHEN value = '-0.0' THEN '0.0'
            WHEN value NOT LIKE '%nan' THEN value END) AS distinct_values
    FROM columns LEFT JOIN cells USING (column_name)
    GROUP BY 1
)
