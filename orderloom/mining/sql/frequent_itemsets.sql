-- Frequent sets grow by one greater item at a time, within each basket that holds them.
WITH RECURSIVE members AS (SELECT *, count(DISTINCT order_id) OVER () AS baskets FROM (${basket_items})),
held (order_id, items, baskets) AS (
    SELECT DISTINCT order_id, []::BIGINT[], baskets FROM members
    UNION ALL
    SELECT order_id, list_append(items, item_id), m.baskets
    FROM held JOIN members m USING (order_id)
    WHERE len(items) = 0 OR item_id > items[-1]
    QUALIFY count(*) OVER (PARTITION BY items, item_id) >= greatest(5, m.baskets / 1000)
)
SELECT array_to_string(items, ',') AS item_ids, len(items)::INT AS set_size, count(*) AS order_count,
    count(*) / baskets AS support
FROM held
WHERE len(items) > 0
GROUP BY items, baskets
