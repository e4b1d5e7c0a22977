-- The stored entries, and the accepted names that they lack, numbered on from the greatest id.
WITH unseen AS (SELECT item_category FROM (${accepted_rows}) EXCEPT SELECT item_category FROM wh_item_category)
SELECT * FROM wh_item_category
UNION ALL
SELECT (SELECT coalesce(max(item_category_id), 0) FROM wh_item_category) + row_number() OVER (ORDER BY item_category),
    item_category
FROM unseen
