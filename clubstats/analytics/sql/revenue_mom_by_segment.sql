WITH totals AS (
    SELECT coalesce(segment, '(none)') AS segment, coalesce(concept, '(none)') AS concept,
        date_trunc('month', paid_on)::DATE AS month, coalesce(sum(amount), 0)::DECIMAL(28, 2) AS revenue
    FROM payments LEFT JOIN members USING (member_id)
    WHERE paid_on IS NOT NULL
    GROUP BY 1, 2, 3
), paired AS (
    SELECT *, lag(month) OVER series AS prev_month, lag(revenue) OVER series AS prev_revenue
    FROM totals
    WINDOW series AS (PARTITION BY segment, concept ORDER BY month)
)
SELECT *, (revenue - prev_revenue)::DOUBLE * 100 / nullif(prev_revenue, 0)::DOUBLE AS growth_pct
FROM paired
