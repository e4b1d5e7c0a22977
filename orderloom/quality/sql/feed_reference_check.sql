WITH new_rows AS (
    FROM order_feed WHERE suffix(file_name, '.parquet') AND file_name NOT IN (SELECT file_name FROM processed_files)
),
columns (column_name, parent) AS (
    VALUES ('order_id', 'order_id'), ('user_id', 'user_id'), ('driver_id', 'driver_id'), ('store_id', 'store_id'),
        ('item_id', 'item_id'), ('item_replaced_id', 'item_id')
),
used AS (
    FROM (
        SELECT order_id, user_id, driver_id, store_id, item_id, nullif(item_replaced_id, 0) AS item_replaced_id
        FROM new_rows
    ) UNPIVOT (id FOR column_name IN (COLUMNS(*)))
),
supplied_ids AS (
    SELECT DISTINCT parent, id, true AS is_supplied
    FROM (SELECT order_id, user_id, driver_id, store_id, item_id FROM (${accepted_rows}))
        UNPIVOT (id FOR parent IN (COLUMNS(*)))
),
stored_ids (parent, id, is_stored) AS (
    SELECT 'order_id', order_id, true FROM wh_orders
    UNION ALL SELECT 'user_id', user_id, true FROM wh_users
    UNION ALL SELECT 'driver_id', driver_id, true FROM wh_driver
    UNION ALL SELECT 'store_id', store_id, true FROM wh_store
    UNION ALL SELECT 'item_id', item_id, true FROM wh_items
)
SELECT column_name, count(DISTINCT id) AS id_count,
    count(DISTINCT id) FILTER (is_stored) AS stored,
    count(DISTINCT id) FILTER (is_stored IS NULL AND is_supplied) AS supplied,
    count(DISTINCT id) FILTER (is_stored IS NULL AND is_supplied IS NULL) AS unresolved,
    count(id) FILTER (is_stored IS NULL AND is_supplied IS NULL) AS unresolved_rows
FROM columns
LEFT JOIN used USING (column_name)
LEFT JOIN stored_ids USING (parent, id)
LEFT JOIN supplied_ids USING (parent, id)
GROUP BY 1
