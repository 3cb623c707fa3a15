WITH placed (table_name, month) AS (
    SELECT 'payments', coalesce(strftime(paid_on, '%Y-%m'), '(none)') FROM payments
    UNION ALL SELECT 'enrollments', coalesce(strftime(enrolled_on, '%Y-%m'), '(none)') FROM enrollments
    UNION ALL SELECT 'schedules', '(all)' FROM schedules
)
SELECT table_name, month, count(*) AS n_rows FROM placed GROUP BY 1, 2
