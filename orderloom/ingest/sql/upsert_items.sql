-- Per item, the latest file's title, price and category.
WITH offers AS (
    WITH ids AS (
        SELECT item_category, min(item_category_id) AS item_category_id FROM (${extend_item_categories}) GROUP BY 1)
    SELECT * FROM (${accepted_rows}) JOIN ids USING (item_category)
),
winners AS (
    SELECT item_id, item_title, item_price, item_category_id
    FROM offers
    QUALIFY 1 = row_number() OVER (
        PARTITION BY item_id
        ORDER BY landed_at DESC, file_name DESC, item_title DESC, item_price DESC, item_category_id DESC)
)
SELECT * FROM winners
UNION ALL
SELECT * FROM wh_items ANTI JOIN winners USING (item_id)
