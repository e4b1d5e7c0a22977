WITH accepted AS (FROM (${sound_rows}) WHERE suffix(file_name, '.parquet')),
stated (owner_id, attribute, value, created_at, landed_at, file_name) AS (
    SELECT user_id, 'user_phone', user_phone, created_at, landed_at, file_name FROM accepted
    UNION ALL SELECT driver_id, 'driver_phone', driver_phone, created_at, landed_at, file_name FROM accepted
    UNION ALL SELECT store_id, 'store_address', store_address, created_at, landed_at, file_name FROM accepted
    UNION ALL SELECT item_id, 'item_title', item_title, created_at, landed_at, file_name FROM accepted
    UNION ALL SELECT item_id, 'item_category', item_category, created_at, landed_at, file_name FROM accepted
),
daily AS (
    SELECT owner_id, attribute, value, created_at::DATE AS day
    FROM stated
    QUALIFY 1 = row_number() OVER (
        PARTITION BY owner_id, attribute, day ORDER BY created_at DESC, landed_at DESC, file_name DESC, value DESC)
),
runs AS (
    SELECT *, row_number() OVER (PARTITION BY owner_id, attribute ORDER BY day)
        - row_number() OVER (PARTITION BY owner_id, attribute, value ORDER BY day) AS run
    FROM daily
),
periods AS (
    SELECT owner_id, attribute, value, min(day) AS valid_from, count(*) AS observed_days FROM runs GROUP BY 1, 2, 3, run
)
SELECT owner_id, attribute, valid_from, lead(valid_from) OVER history AS valid_to, value,
    lag(value) OVER history AS previous_value, observed_days
FROM periods
WINDOW history AS (PARTITION BY owner_id, attribute ORDER BY valid_from)
