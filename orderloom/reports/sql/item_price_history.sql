WITH runs AS (
    SELECT *, row_number() OVER (PARTITION BY item_id ORDER BY day)
        - row_number() OVER (PARTITION BY item_id, price ORDER BY day) AS run
    FROM (${daily_prices})
),
periods AS (SELECT item_id, price, min(day) AS valid_from, count(*) AS observed_days FROM runs GROUP BY 1, 2, run)
SELECT item_id, valid_from, lead(valid_from) OVER history AS valid_to, price AS item_price,
    lag(price) OVER history AS previous_price, observed_days
FROM periods
WINDOW history AS (PARTITION BY item_id ORDER BY valid_from)
