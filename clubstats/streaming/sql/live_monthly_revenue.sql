WITH entries AS (
    SELECT payment_id, paid_on, amount, NULL AS seq, 'U' AS op FROM payments
    UNION ALL
    SELECT row_id, paid_on, amount, seq, op FROM change_log
), remaining AS (
    SELECT * FROM entries
    QUALIFY row_number() OVER (PARTITION BY payment_id ORDER BY seq DESC NULLS LAST) = 1 AND op <> 'D'
), months AS (
    SELECT unnest(generate_series(date_trunc('month', min(paid_on)), max(paid_on), INTERVAL 1 MONTH))::DATE AS month
    FROM remaining
), totals AS (
    SELECT month, coalesce(sum(amount), 0)::DECIMAL(28, 2) AS revenue, count(payment_id) AS n_payments
    FROM months LEFT JOIN remaining ON date_trunc('month', paid_on) = month
    GROUP BY month
)
SELECT *,
    (revenue - lag(revenue) OVER series)::DOUBLE * 100 / nullif(lag(revenue) OVER series, 0)::DOUBLE AS growth_pct
FROM totals
WINDOW series AS (ORDER BY month)
