WITH pairs AS (
    SELECT item_id, item_replaced_id, count(*) AS line_count,
        count(*) FILTER ((order_id, item_replaced_id) IN (SELECT order_id, item_id FROM wh_order_to_item))
            AS with_own_line
    FROM wh_order_to_item
    WHERE item_replaced_id <> 0
    GROUP BY 1, 2
)
SELECT p.*, line_count / sum(line_count) OVER (PARTITION BY p.item_id) AS share,
    (row_number() OVER (PARTITION BY p.item_id ORDER BY line_count DESC, item_replaced_id))::INT AS place,
    given.item_price - own.item_price AS price_difference,
    given.item_category_id = own.item_category_id AS same_category
FROM pairs p
LEFT JOIN wh_items own ON own.item_id = p.item_id
LEFT JOIN wh_items given ON given.item_id = p.item_replaced_id
