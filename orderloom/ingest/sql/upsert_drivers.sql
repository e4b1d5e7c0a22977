-- Per courier, the latest file's phone.
WITH offers AS (${accepted_rows}),
winners AS (
    SELECT driver_id, driver_phone
    FROM offers
    QUALIFY 1 = row_number() OVER (
        PARTITION BY driver_id
        ORDER BY landed_at DESC, file_name DESC, driver_phone DESC)
)
SELECT * FROM winners
UNION ALL
SELECT * FROM wh_driver ANTI JOIN winners USING (driver_id)
