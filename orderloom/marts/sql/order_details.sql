-- Every order with its store, its deliveries and its exact money. Turnover is null if no line has a price.
SELECT *, if(paid_at IS NULL, 0, turnover) AS revenue
FROM wh_orders
LEFT JOIN wh_store USING (store_id)
LEFT JOIN (
    SELECT order_id, count(*) AS sold_lines, sum(weight * unit_price) AS turnover FROM (${sold_lines}) GROUP BY 1
) USING (order_id)
LEFT JOIN (
    SELECT order_id, min(delivery_started_at) AS started_at, max(delivered_at) AS delivered_at, count(*) AS couriers
    FROM wh_delivery GROUP BY 1
) USING (order_id)
