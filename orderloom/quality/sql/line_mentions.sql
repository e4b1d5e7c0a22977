-- The rows of order files that name an order, each with its file's version and whether it has a fault.
SELECT order_id, item_id, file_name, (landed_at, file_name) AS version, coalesce(reasons, '') <> '' AS faulty
FROM (${checked_rows})
WHERE order_id IS NOT NULL AND suffix(file_name, '.parquet')
