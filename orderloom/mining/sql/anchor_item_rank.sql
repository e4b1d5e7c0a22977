WITH RECURSIVE members AS (SELECT *, count(DISTINCT item_id) OVER () AS item_count FROM (${basket_items})),
walk (iteration, item_id, order_count, score) AS (
    SELECT 0, item_id, count(*), 1 / item_count FROM members GROUP BY item_id, item_count
    UNION ALL
    SELECT iteration + 1, item_id, order_count, 0.15 / item_count + 0.85 * sum(received)
    FROM (
        SELECT *, avg(score / order_count) OVER (PARTITION BY order_id) AS received
        FROM walk JOIN members USING (item_id)
        WHERE iteration < 10
    )
    GROUP BY iteration, item_id, order_count, item_count
)
SELECT item_id, order_count, score FROM walk WHERE iteration = 10
