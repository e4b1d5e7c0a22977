SELECT order_id, created_at AS dt, user_id, store_id, store_name, store_city AS city, delivered_at,
    coalesce(couriers, 0) AS drivers_cnt,
    turnover::DECIMAL(15, 2) AS turnover,
    revenue::DECIMAL(15, 2) AS revenue,
    delivery_cost::DECIMAL(15, 2) AS delivery_cost,
    (revenue - delivery_cost)::DECIMAL(15, 2) AS profit
FROM (${order_details})
WHERE sold_lines > 0
