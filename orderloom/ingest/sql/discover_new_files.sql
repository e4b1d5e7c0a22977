SELECT coalesce(l.file_name, p.file_name) AS file_name,
    CASE WHEN l.file_name = p.file_name THEN 'processed'
        WHEN l.file_name IS NULL THEN 'archived'
        WHEN suffix(l.file_name, '.parquet') THEN 'new'
        ELSE 'ignored' END AS status,
    landed_at, processed_at, coalesce(landed_at > processed_at, false) AS changed_after_load
FROM landing_files l FULL JOIN processed_files p ON l.file_name = p.file_name
