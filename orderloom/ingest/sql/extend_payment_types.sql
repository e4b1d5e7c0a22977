-- The stored entries, and the accepted names that they lack, numbered on from the greatest id.
WITH unseen AS (SELECT payment_type FROM (${accepted_rows}) EXCEPT SELECT payment_type FROM wh_payment_type)
SELECT * FROM wh_payment_type
UNION ALL
SELECT (SELECT coalesce(max(payment_type_id), 0) FROM wh_payment_type) + row_number() OVER (ORDER BY payment_type),
    payment_type
FROM unseen
