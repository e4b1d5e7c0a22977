WITH RECURSIVE steps AS (${substitution_steps}),
links (a, b) AS (SELECT item_id, substitute_id FROM steps UNION ALL SELECT substitute_id, item_id FROM steps),
reached (item_id, origin) AS (
    SELECT a, a FROM links
    UNION
    SELECT b, origin FROM reached JOIN links ON a = item_id WHERE origin < b
),
labels AS (SELECT item_id, min(origin) AS group_id FROM reached GROUP BY 1)
SELECT item_id, group_id, count(*) OVER own AS group_size, (sum(lines) OVER own)::BIGINT AS group_replacements
FROM labels LEFT JOIN (SELECT item_id, sum(strength) AS lines FROM steps GROUP BY 1) USING (item_id)
WINDOW own AS (PARTITION BY group_id)
