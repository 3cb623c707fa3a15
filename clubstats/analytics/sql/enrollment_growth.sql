WITH months AS (
    SELECT unnest(
        generate_series(date_trunc('month', min(enrolled_on)), max(enrolled_on), INTERVAL 1 MONTH)
    )::DATE AS period
    FROM enrollments
), counts AS (
    SELECT period, count(enrollment_id) AS n_enrollments,
        lag(count(enrollment_id)) OVER (ORDER BY period) AS prev_enrollments
    FROM months LEFT JOIN enrollments ON date_trunc('month', enrolled_on) = period
    GROUP BY period
)
SELECT *, n_enrollments - prev_enrollments AS delta, delta::DOUBLE * 100 / nullif(prev_enrollments, 0) AS growth_pct
FROM counts
