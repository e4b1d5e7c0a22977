-- The accepted rows that aren't held back for an unknown replacement.
WITH accepted AS (${accepted_rows})
SELECT * FROM accepted
WHERE coalesce(item_replaced_id, 0) IN (SELECT 0 UNION SELECT item_id FROM wh_items UNION SELECT item_id FROM accepted)
