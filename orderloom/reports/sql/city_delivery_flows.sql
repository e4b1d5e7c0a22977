SELECT from_city, to_city, from_city = to_city AS same_city, count(*) AS order_count, count(DISTINCT user_id) AS buyers,
    sum(delivery_cost)::DECIMAL(18, 2) AS delivery_cost,
    count(*) / sum(count(*)) OVER (PARTITION BY from_city) AS order_share
FROM (
    SELECT *, lower(trim(store_city, ' ')) AS from_city, lower(trim(delivery_city, ' ')) AS to_city
    FROM wh_orders JOIN wh_store USING (store_id)
)
GROUP BY 1, 2
