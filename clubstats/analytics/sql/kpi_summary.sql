WITH facts AS (
    SELECT paid_on AS day, amount, member_id, true AS is_payment FROM payments
    UNION ALL
    SELECT enrolled_on, NULL, NULL, false FROM enrollments
), labelled AS (
    SELECT *, unnest(['month', 'year', 'all']) AS grain,
        unnest([strftime(day, '%Y-%m'), strftime(day, '%Y'), 'all']) AS period
    FROM facts WHERE day IS NOT NULL
)
SELECT grain, period, coalesce(sum(amount), 0)::DECIMAL(28, 2) AS revenue,
    count(*) FILTER (is_payment) AS n_payments,
    count(DISTINCT member_id) AS n_paying_members,
    count(*) FILTER (NOT is_payment) AS n_enrollments
FROM labelled
GROUP BY 1, 2
