WITH RECURSIVE contacts (user_id, contact) AS (
    SELECT user_id, 'phone ' || regexp_replace(user_phone, '[^0-9]', '', 'g')
    FROM wh_users
    WHERE regexp_matches(user_phone, '[1-9]')
    UNION ALL
    SELECT DISTINCT user_id, 'address ' || lower(trim(address_text, ' '))
    FROM wh_orders JOIN wh_users USING (user_id)
    WHERE trim(address_text, ' ') <> ''
),
reached (user_id, origin) AS (
    SELECT user_id, user_id FROM wh_users
    UNION
    SELECT other.user_id, origin
    FROM reached JOIN contacts own USING (user_id) JOIN contacts other USING (contact)
    WHERE origin < other.user_id
)
SELECT user_id, min(origin) AS group_id, count(*) OVER (PARTITION BY min(origin)) AS group_size
FROM reached
GROUP BY 1
