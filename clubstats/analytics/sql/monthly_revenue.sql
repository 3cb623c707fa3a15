WITH months AS (
    SELECT unnest(generate_series(date_trunc('month', min(paid_on)), max(paid_on), INTERVAL 1 MONTH))::DATE AS month
    FROM payments
)
SELECT month, coalesce(sum(amount), 0)::DECIMAL(28, 2) AS revenue, count(payment_id) AS n_payments
FROM months LEFT JOIN payments ON date_trunc('month', paid_on) = month
GROUP BY month
