SELECT year(created_at)::INT AS year, month(created_at)::INT AS month,
    ((day(created_at) + 6) // 7)::INT AS week_in_month, day(created_at)::INT AS day, created_at AS created_date,
    delivery_city AS city, store_id, store_name, store_address, item_category,
    if(item_price IS NULL, NULL, item_id) AS item_id, item_title,
    sum(if(is_replacement, 0, item_quantity))::DECIMAL(15, 2) AS items_qty_gross,
    sum(item_canceled_quantity)::DECIMAL(15, 2) AS items_qty_canceled,
    sum(net)::DECIMAL(15, 2) AS items_qty_net,
    count(DISTINCT order_id) AS orders_with_item,
    count(DISTINCT order_id) FILTER (item_canceled_quantity > 0) AS orders_with_item_cancellation,
    coalesce(sum(net * item_price), 0)::DECIMAL(15, 2) AS revenue_before_discounts,
    coalesce(sum(net * item_factor * item_price), 0)::DECIMAL(15, 2) AS revenue_after_item_discount,
    coalesce(sum(weight * item_price), 0)::DECIMAL(15, 2) AS revenue_after_order_discount
FROM (${line_details}) LEFT JOIN wh_item_category USING (item_category_id) LEFT JOIN wh_store USING (store_id)
GROUP BY ALL
