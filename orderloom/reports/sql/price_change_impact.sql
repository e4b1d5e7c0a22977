WITH changes AS (
    SELECT item_id, stored.item_price AS old_price, loaded.item_price AS new_price
    FROM wh_items stored JOIN (${upsert_items}) loaded USING (item_id)
    WHERE stored.item_price <> loaded.item_price
),
charged AS (SELECT if(replaced, item_replaced_id, item_id) AS item_id, created_at, weight FROM (${sold_lines}))
SELECT item_id, old_price, new_price, count(weight) AS line_count, min(created_at) AS first_day,
    coalesce(sum(weight * old_price), 0)::DECIMAL(18, 2) AS turnover_before,
    coalesce(sum(weight * (new_price - old_price)), 0)::DECIMAL(18, 2) AS restated_by
FROM changes LEFT JOIN charged USING (item_id)
GROUP BY 1, 2, 3
