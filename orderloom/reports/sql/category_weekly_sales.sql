SELECT *, revenue / nullif(sum(revenue) OVER (PARTITION BY year, month, week_in_month, city), 0) AS revenue_share
FROM (
    SELECT year(created_at)::INT AS year, month(created_at)::INT AS month,
        ((day(created_at) + 6) // 7)::INT AS week_in_month, delivery_city AS city, item_category,
        count(DISTINCT order_id) AS order_count, count(DISTINCT item_id) AS item_count,
        sum(net)::DECIMAL(18, 2) AS items_qty_net, sum(weight * item_price)::DECIMAL(18, 2) AS revenue
    FROM (${sold_lines}) JOIN wh_item_category USING (item_category_id)
    GROUP BY ALL
)
