WITH mentions AS (${line_mentions}),
latest AS (FROM mentions QUALIFY version = max(version) OVER (PARTITION BY order_id)),
judged AS (SELECT order_id, file_name AS dropped_by FROM latest GROUP BY 1, 2 HAVING count(item_id) = count(*)),
seen AS (SELECT order_id, item_id, arg_max(file_name, version) AS last_file FROM mentions GROUP BY 1, 2)
SELECT order_id, item_id, last_file, dropped_by
FROM (FROM (${upsert_order_lines}) ANTI JOIN latest USING (order_id, item_id))
JOIN judged USING (order_id)
LEFT JOIN seen USING (order_id, item_id)
