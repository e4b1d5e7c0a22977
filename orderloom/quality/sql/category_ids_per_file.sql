SELECT *,
    (SELECT min(item_category_id) FROM wh_item_category c WHERE c.item_category = f.item_category) AS stored_id,
    EXISTS (
        FROM wh_item_category c WHERE item_category_id = file_category_id AND c.item_category <> f.item_category
    ) AS relabels
FROM (
    SELECT DISTINCT file_name, item_category,
        dense_rank() OVER (PARTITION BY file_name ORDER BY item_category) AS file_category_id
    FROM order_feed
    WHERE item_category IS NOT NULL
) f
