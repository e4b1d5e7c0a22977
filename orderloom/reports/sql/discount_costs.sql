SELECT date_trunc('month', created_at)::DATE AS month, item_category_id,
    (floor(10 * (1 - item_factor * order_factor)) * 10)::INT AS depth_band, count(*) AS line_count,
    sum(net * item_price)::DECIMAL(18, 2) AS list_amount,
    sum(net * item_price * item_discount * 0.01)::DECIMAL(18, 2) AS item_discount_cost,
    sum(net * item_price * item_factor * order_discount * 0.01)::DECIMAL(18, 2) AS order_discount_cost,
    sum(weight * item_price)::DECIMAL(18, 2) AS revenue
FROM (${sold_lines})
GROUP BY ALL
