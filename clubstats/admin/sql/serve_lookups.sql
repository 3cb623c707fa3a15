WITH periods (lookup, table_name, first_day, last_day) AS (
    VALUES ('december', 'payments', DATE '2024-12-01', DATE '2024-12-31'),
        ('year', 'payments', DATE '2024-01-01', DATE '2024-12-31'),
        ('week', 'enrollments', DATE '2024-11-25', DATE '2024-12-01'),
        ('quarter', 'enrollments', DATE '2024-10-01', DATE '2024-12-31')
), dated AS (
    SELECT 'payments' AS table_name, payment_id AS row_id, paid_on AS day, member_id, amount FROM payments
    UNION ALL
    SELECT 'enrollments', enrollment_id, enrolled_on, member_id, NULL FROM enrollments
)
SELECT lookup, table_name, row_id, day, member_id, NULL::BIGINT AS class_id, amount
FROM periods JOIN dated USING (table_name)
WHERE day BETWEEN first_day AND last_day
UNION ALL
SELECT category, 'schedules', schedule_id, NULL, NULL, class_id, NULL
FROM schedules JOIN classes USING (class_id)
WHERE category IN ('water', 'combat')
