SELECT date_trunc('month', created_at)::DATE AS month, store_id, count(*) AS line_count,
    count(price) AS observed_lines,
    sum(weight * item_price)::DECIMAL(18, 2) AS revenue_current,
    sum(weight * coalesce(price, item_price))::DECIMAL(18, 2) AS revenue_then
FROM (${sold_lines}) l ASOF LEFT JOIN (${daily_prices}) p ON l.item_id = p.item_id AND l.created_at >= p.day
GROUP BY ALL
