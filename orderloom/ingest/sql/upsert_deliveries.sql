-- Per courier and order, the latest file's times. Nulls sort last, so they lose ties.
WITH offers AS (${accepted_rows}),
winners AS (
    SELECT driver_id, order_id, delivery_started_at, delivered_at
    FROM offers
    QUALIFY 1 = row_number() OVER (
        PARTITION BY driver_id, order_id
        ORDER BY landed_at DESC, file_name DESC, delivery_started_at DESC, delivered_at DESC)
)
SELECT * FROM winners
UNION ALL
SELECT * FROM wh_delivery ANTI JOIN winners USING (driver_id, order_id)
