WITH texts AS (
    SELECT payment_type, item_category, order_cancellation_reason, split_part(address_text, ', ', 1) AS delivery_city
    FROM order_feed
),
spellings AS (
    SELECT column_name, spelling, count(*) AS row_count,
        lower(nfc_normalize(trim(regexp_replace(spelling, '[\s\p{Z}]+', ' ', 'g')))) AS name
    FROM texts
    UNPIVOT (spelling FOR column_name IN (payment_type, item_category, order_cancellation_reason, delivery_city))
    GROUP BY 1, 2
)
SELECT column_name, spelling, row_count, first(spelling) OVER alike AS usual_spelling,
    first(row_count) OVER alike AS usual_rows
FROM spellings
WINDOW alike AS (PARTITION BY column_name, name ORDER BY row_count DESC, spelling)
QUALIFY spelling <> usual_spelling
