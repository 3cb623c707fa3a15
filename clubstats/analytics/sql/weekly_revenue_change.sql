WITH weeks AS (
    SELECT unnest(generate_series(date_trunc('week', min(paid_on)), max(paid_on), INTERVAL 7 DAY))::DATE AS week
    FROM payments
), totals AS (
    SELECT week, coalesce(sum(amount), 0)::DECIMAL(28, 2) AS revenue, count(payment_id) AS n_payments
    FROM weeks LEFT JOIN payments ON date_trunc('week', paid_on) = week
    GROUP BY week
), paired AS (
    SELECT *, lag(revenue) OVER (ORDER BY week) AS prev_revenue FROM totals
)
SELECT *,
    (revenue - prev_revenue)::DECIMAL(28, 2) AS delta,
    delta::DOUBLE * 100 / nullif(prev_revenue, 0)::DOUBLE AS growth_pct
FROM paired
