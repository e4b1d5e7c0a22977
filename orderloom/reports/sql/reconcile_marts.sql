SELECT created_at AS dt, store_id,
    sum(weight * coalesce(unit_price, 0))::DECIMAL(18, 2) AS turnover,
    sum(weight * item_price)::DECIMAL(18, 2) AS own_price_revenue,
    sum(weight * (coalesce(unit_price, 0) - item_price))::DECIMAL(18, 2) AS difference,
    count(*) FILTER (replaced) AS replaced_lines
FROM (${sold_lines})
GROUP BY ALL
