WITH RECURSIVE steps AS (${substitution_steps}),
walks AS (
    SELECT item_id, substitute_id, 1 AS hops, strength FROM steps
    UNION
    SELECT w.item_id, s.substitute_id, hops + 1, least(w.strength, s.strength)
    FROM walks w JOIN steps s ON s.item_id = w.substitute_id
    WHERE hops < 5
)
SELECT * FROM walks
WHERE item_id <> substitute_id
QUALIFY row_number() OVER (PARTITION BY item_id, substitute_id ORDER BY hops, strength DESC) = 1
