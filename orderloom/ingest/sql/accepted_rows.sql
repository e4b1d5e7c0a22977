-- The sound rows of new files, in the form that the warehouse stores.
SELECT * REPLACE (created_at::DATE AS created_at, paid_at::DATE AS paid_at, canceled_at::DATE AS canceled_at),
    split_part(store_address, ', ', 1) AS store_name,
    split_part(store_address, ', ', 2) AS store_city,
    split_part(address_text, ', ', 1) AS delivery_city
FROM (${sound_rows})
WHERE suffix(file_name, '.parquet') AND file_name NOT IN (SELECT file_name FROM processed_files)
