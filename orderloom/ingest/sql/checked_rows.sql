-- Every feed row with its faults; `reasons` is empty for a sound row.
SELECT *, array_to_string(list_sort(list_distinct([
    CASE WHEN order_id IS NULL THEN 'order_id:null' END,
    CASE WHEN user_id IS NULL THEN 'user_id:null' END,
    CASE WHEN user_phone IS NULL THEN 'user_phone:null' END,
    CASE WHEN driver_id IS NULL THEN 'driver_id:null' END,
    CASE WHEN driver_phone IS NULL THEN 'driver_phone:null' END,
    CASE WHEN store_id IS NULL THEN 'store_id:null' END,
    CASE WHEN address_text IS NULL THEN 'address_text:null' END,
    CASE WHEN payment_type IS NULL THEN 'payment_type:null' END,
    CASE WHEN item_id IS NULL THEN 'item_id:null' END,
    CASE WHEN item_title IS NULL THEN 'item_title:null' END,
    CASE WHEN item_category IS NULL THEN 'item_category:null' END,
    CASE WHEN created_at IS NULL THEN 'created_at:null' END,
    'store_address:' || CASE WHEN store_address IS NULL THEN 'null'
        WHEN NOT contains(store_address, ', ') THEN 'no_city' END,
    'item_price:' || CASE WHEN item_price IS NULL THEN 'null'
        WHEN isnan(item_price) THEN 'nan'
        WHEN TRY_CAST(item_price::VARCHAR AS DECIMAL(9, 2)) IS NULL THEN 'range' END,
    'item_quantity:' || CASE WHEN item_quantity IS NULL THEN 'null'
        WHEN isnan(item_quantity) THEN 'nan'
        WHEN TRY_CAST(item_quantity::VARCHAR AS DECIMAL(9, 2)) IS NULL THEN 'range' END,
    'item_canceled_quantity:' || CASE WHEN item_canceled_quantity IS NULL THEN 'null'
        WHEN isnan(item_canceled_quantity) THEN 'nan'
        WHEN TRY_CAST(item_canceled_quantity::VARCHAR AS DECIMAL(9, 2)) IS NULL THEN 'range' END,
    'item_discount:' || CASE WHEN item_discount IS NULL THEN 'null'
        WHEN isnan(item_discount) THEN 'nan'
        WHEN TRY_CAST(item_discount::VARCHAR AS DECIMAL(5, 2)) IS NULL THEN 'range' END,
    'order_discount:' || CASE WHEN order_discount IS NULL THEN 'null'
        WHEN isnan(order_discount) THEN 'nan'
        WHEN TRY_CAST(order_discount::VARCHAR AS DECIMAL(5, 2)) IS NULL THEN 'range' END,
    'delivery_cost:' || CASE WHEN delivery_cost IS NULL THEN 'null'
        WHEN isnan(delivery_cost) THEN 'nan'
        WHEN TRY_CAST(delivery_cost::VARCHAR AS DECIMAL(9, 2)) IS NULL THEN 'range' END
])), ',') AS reasons
FROM order_feed
