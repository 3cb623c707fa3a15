WITH used AS (
    SELECT member_id, amount, date_trunc('month', paid_on)::DATE AS month,
        date_trunc('month', min(paid_on) OVER (PARTITION BY member_id))::DATE AS cohort
    FROM payments WHERE paid_on IS NOT NULL AND member_id IS NOT NULL
), cohorts AS (
    SELECT cohort, count(DISTINCT member_id) AS cohort_size FROM used GROUP BY 1
), grid AS (
    SELECT *, unnest(generate_series(0, date_diff('month', cohort, (SELECT max(month) FROM used))))::INT AS months_since
    FROM cohorts
), cells AS (
    SELECT g.cohort, months_since, cohort_size, count(DISTINCT member_id) AS n_active, coalesce(sum(amount), 0) AS paid
    FROM grid g LEFT JOIN used u ON u.cohort = g.cohort AND date_diff('month', u.cohort, u.month) = months_since
    GROUP BY 1, 2, 3
)
SELECT cohort, months_since, cohort_size, n_active, n_active::DOUBLE * 100 / cohort_size AS retention_pct,
    (sum(paid) OVER (PARTITION BY cohort ORDER BY months_since))::DECIMAL(28, 2) AS cumulative_revenue
FROM cells
