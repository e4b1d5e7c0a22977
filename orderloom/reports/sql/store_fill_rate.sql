SELECT date_trunc('week', created_at)::DATE AS week_start, store_id, item_category_id, count(*) AS line_count,
    count(*) FILTER (replaced) AS replaced_lines,
    count(*) FILTER (NOT replaced AND item_canceled_quantity > 0) AS short_lines,
    sum(item_quantity)::DECIMAL(18, 2) AS ordered_quantity,
    sum(if(replaced, 0, least(net, item_quantity)))::DECIMAL(18, 2) AS supplied_quantity,
    supplied_quantity / ordered_quantity AS fill_rate
FROM (${sold_lines})
WHERE item_quantity > 0 AND NOT is_replacement
GROUP BY 1, 2, 3
