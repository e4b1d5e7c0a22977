-- The feed with NaN as null and -0.0 as 0.0.
SELECT * REPLACE (
    if(isnan(item_price), NULL, if(item_price = 0, 0, item_price))
        AS item_price,
    if(isnan(item_quantity), NULL, if(item_quantity = 0, 0, item_quantity))
        AS item_quantity,
    if(isnan(item_canceled_quantity), NULL, if(item_canceled_quantity = 0, 0, item_canceled_quantity))
        AS item_canceled_quantity,
    if(isnan(item_discount), NULL, if(item_discount = 0, 0, item_discount))
        AS item_discount,
    if(isnan(order_discount), NULL, if(order_discount = 0, 0, order_discount))
        AS order_discount,
    if(isnan(delivery_cost), NULL, if(delivery_cost = 0, 0, delivery_cost))
        AS delivery_cost
)
FROM order_feed
