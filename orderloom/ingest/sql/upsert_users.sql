-- Per buyer, the latest file's phone.
WITH offers AS (${accepted_rows}),
winners AS (
    SELECT user_id, user_phone
    FROM offers
    QUALIFY 1 = row_number() OVER (
        PARTITION BY user_id
        ORDER BY landed_at DESC, file_name DESC, user_phone DESC)
)
SELECT * FROM winners
UNION ALL
SELECT * FROM wh_users ANTI JOIN winners USING (user_id)
