WITH members AS (SELECT *, count(*) OVER (PARTITION BY item_id) AS n FROM (${basket_items}))
SELECT a.item_id AS item_a, b.item_id AS item_b, count(*) AS pair_orders,
    count(*) / a.n AS confidence_ab, count(*) / b.n AS confidence_ba,
    count(*) * (SELECT count(DISTINCT order_id) FROM members) / (a.n * b.n) AS lift
FROM members a JOIN members b ON a.order_id = b.order_id AND a.item_id < b.item_id
GROUP BY a.item_id, b.item_id, a.n, b.n
HAVING count(*) >= 5
