SELECT file_name, order_id, item_id, driver_id, reasons
FROM (${checked_rows})
WHERE reasons <> '' AND suffix(file_name, '.parquet') AND file_name NOT IN (SELECT file_name FROM processed_files)
