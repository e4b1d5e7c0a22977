WITH earners AS (
    SELECT store_id, item_id, sum(weight * item_price)::DECIMAL(18, 2) AS revenue
    FROM (${sold_lines})
    GROUP BY 1, 2
    HAVING revenue > 0
)
SELECT store_id, item_id, revenue, place, reached / total AS running_share,
    CASE WHEN reached - revenue < total * 0.80 THEN 'A' WHEN reached - revenue < total * 0.95 THEN 'B' ELSE 'C' END
        AS abc_class
FROM (
    SELECT *, row_number() OVER ranking AS place, sum(revenue) OVER ranking AS reached,
        sum(revenue) OVER (PARTITION BY store_id) AS total
    FROM earners
    WINDOW ranking AS (PARTITION BY store_id ORDER BY revenue DESC, item_id)
)
