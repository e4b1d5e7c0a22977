WITH sales AS (
    SELECT grain, date_trunc(grain, created_at)::DATE AS period_start, store_id, item_id,
        sum(net)::DECIMAL(18, 2) AS net_quantity
    FROM (SELECT *, unnest(['day', 'week', 'month']) AS grain FROM (${line_details}))
    GROUP BY ALL
),
places AS (
    SELECT *,
        row_number() OVER (PARTITION BY grain, period_start, store_id ORDER BY net_quantity DESC, item_id) AS top,
        row_number() OVER (PARTITION BY grain, period_start, store_id ORDER BY net_quantity, item_id) AS bottom
    FROM sales
)
SELECT grain, period_start, store_id, side, place::INT AS place, item_id, net_quantity
FROM places UNPIVOT (place FOR side IN (top, bottom))
WHERE place <= 5
