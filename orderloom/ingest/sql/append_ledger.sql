SELECT * FROM processed_files
UNION ALL
SELECT file_name, TIMESTAMP '2025-03-31 06:00:00'
FROM landing_files ANTI JOIN processed_files USING (file_name)
WHERE suffix(file_name, '.parquet')
