-- Per store, the latest file's address.
WITH offers AS (${accepted_rows}),
winners AS (
    SELECT store_id, store_address, store_name, store_city
    FROM offers
    QUALIFY 1 = row_number() OVER (
        PARTITION BY store_id
        ORDER BY landed_at DESC, file_name DESC, store_address DESC, store_name DESC, store_city DESC)
)
SELECT * FROM winners
UNION ALL
SELECT * FROM wh_store ANTI JOIN winners USING (store_id)
