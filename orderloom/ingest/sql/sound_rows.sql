-- The feed rows without a fault, their numbers rounded by way of their shortest text.
SELECT * REPLACE (
    TRY_CAST(item_price::VARCHAR AS DECIMAL(9, 2)) AS item_price,
    TRY_CAST(item_quantity::VARCHAR AS DECIMAL(9, 2)) AS item_quantity,
    TRY_CAST(item_canceled_quantity::VARCHAR AS DECIMAL(9, 2)) AS item_canceled_quantity,
    TRY_CAST(item_discount::VARCHAR AS DECIMAL(5, 2)) AS item_discount,
    TRY_CAST(order_discount::VARCHAR AS DECIMAL(5, 2)) AS order_discount,
    TRY_CAST(delivery_cost::VARCHAR AS DECIMAL(9, 2)) AS delivery_cost
)
FROM (${checked_rows})
WHERE coalesce(reasons, '') = ''
