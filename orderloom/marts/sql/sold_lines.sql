-- The lines whose order and item are both known.
SELECT * FROM (${line_details}) WHERE item_price IS NOT NULL
