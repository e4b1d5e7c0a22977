WITH buyers AS (
    SELECT user_id, (max(max(created_at)) OVER () - max(created_at))::INT AS recency_days, count(*) AS frequency,
        coalesce(sum(turnover), 0)::DECIMAL(18, 2) AS monetary
    FROM (${order_details})
    WHERE paid_at IS NOT NULL AND canceled_at IS NULL
    GROUP BY 1
)
SELECT *,
    (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INT AS r_score,
    (1 + 5 * (rank() OVER (ORDER BY frequency) - 1) // count(*) OVER ())::INT AS f_score,
    (1 + 5 * (rank() OVER (ORDER BY monetary) - 1) // count(*) OVER ())::INT AS m_score
FROM buyers
