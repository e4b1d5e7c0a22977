WITH new AS (FROM (${line_mentions}) ANTI JOIN processed_files USING (file_name)),
hit AS (
    SELECT order_id, item_id, max(version) AS version, arg_max(file_name, version) AS file_name, count(*) AS faulty_rows
    FROM new WHERE faulty AND item_id IS NOT NULL GROUP BY 1, 2
),
sound AS (SELECT order_id, item_id, max((landed_at, file_name)) AS version FROM (${offered_lines}) GROUP BY 1, 2)
SELECT order_id, item_id, file_name, faulty_rows,
    CASE WHEN sound.version >= hit.version THEN 'covered'
        WHEN sound.version IS NOT NULL OR item_quantity IS NOT NULL THEN 'stale'
        ELSE 'missing' END AS outcome
FROM hit
LEFT JOIN sound USING (order_id, item_id)
LEFT JOIN wh_order_to_item USING (order_id, item_id)
