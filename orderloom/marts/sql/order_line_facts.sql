SELECT order_id, item_id, created_at AS dt, store_id, net::DECIMAL(15, 2) AS net_quantity, unit_price, is_replacement,
    (weight * unit_price)::DECIMAL(15, 2) AS amount
FROM (${sold_lines})
