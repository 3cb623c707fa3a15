WITH unmatched (child_table, row_id, column_name, missing_id) AS (
    SELECT 'payments', payment_id, 'member_id', member_id FROM payments ANTI JOIN members USING (member_id)
    UNION ALL
    SELECT 'enrollments', enrollment_id, 'member_id', member_id FROM enrollments ANTI JOIN members USING (member_id)
    UNION ALL
    SELECT 'invoices', invoice_id, 'payment_id', payment_id FROM invoices ANTI JOIN payments USING (payment_id)
    UNION ALL
    SELECT 'enrollments', enrollment_id, 'schedule_id', schedule_id
    FROM enrollments ANTI JOIN schedules USING (schedule_id)
    UNION ALL
    SELECT 'schedules', schedule_id, 'class_id', class_id FROM schedules ANTI JOIN classes USING (class_id)
    UNION ALL
    SELECT 'schedules', schedule_id, 'trainer_id', trainer_id FROM schedules ANTI JOIN trainers USING (trainer_id)
    UNION ALL
    SELECT 'schedules', schedule_id, 'space_id', space_id FROM schedules ANTI JOIN spaces USING (space_id)
)
SELECT * FROM unmatched WHERE missing_id IS NOT NULL
