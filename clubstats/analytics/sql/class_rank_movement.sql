WITH used AS (
    SELECT enrollment_id, class_id, date_trunc('month', enrolled_on)::DATE AS month
    FROM enrollments JOIN schedules USING (schedule_id) JOIN classes USING (class_id)
), grid AS (
    SELECT class_id,
        unnest((SELECT generate_series(min(month), max(month), INTERVAL 1 MONTH) FROM used))::DATE AS month
    FROM classes
), ranked AS (
    SELECT month, class_id, count(enrollment_id) AS n_enrollments,
        dense_rank() OVER (PARTITION BY month ORDER BY count(enrollment_id) DESC) AS popularity_rank
    FROM grid LEFT JOIN used USING (class_id, month)
    GROUP BY 1, 2
)
SELECT *,
    lag(popularity_rank) OVER series - popularity_rank AS places_gained,
    (n_enrollments - lag(n_enrollments) OVER series)::DOUBLE * 100
        / nullif(lag(n_enrollments) OVER series, 0) AS growth_pct
FROM ranked
WINDOW series AS (PARTITION BY class_id ORDER BY month)
