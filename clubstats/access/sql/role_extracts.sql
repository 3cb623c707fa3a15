WITH own_schedules AS (
    SELECT schedule_id, trainer_id FROM schedules JOIN trainers USING (trainer_id)
), own_enrollments AS (
    SELECT trainer_id, member_id FROM enrollments JOIN own_schedules USING (schedule_id)
), whole (table_name, n_rows, n_columns) AS (
    SELECT 'members', count(*), 10 FROM members
    UNION ALL SELECT 'payments', count(*), 6 FROM payments
    UNION ALL SELECT 'invoices', count(*), 4 FROM invoices
    UNION ALL SELECT 'trainers', count(*), 4 FROM trainers
    UNION ALL SELECT 'classes', count(*), 3 FROM classes
    UNION ALL SELECT 'spaces', count(*), 3 FROM spaces
    UNION ALL SELECT 'schedules', count(*), 7 FROM schedules
    UNION ALL SELECT 'enrollments', count(*), 6 FROM enrollments
), given AS (
    SELECT 'manager' AS role_name, * FROM whole
    UNION ALL SELECT 'reception', * FROM whole WHERE table_name <> 'trainers'
    UNION ALL SELECT 'trainer', * FROM whole WHERE table_name IN ('classes', 'spaces')
    UNION ALL SELECT 'trainer', 'schedules', count(*), 7 FROM own_schedules
    UNION ALL SELECT 'trainer', 'enrollments', count(*), 6 FROM own_enrollments
    UNION ALL SELECT 'trainer', 'members', count(DISTINCT (trainer_id, member_id)), 3
    FROM own_enrollments JOIN members USING (member_id)
), pairs AS (
    SELECT unnest(['manager', 'reception', 'trainer']) AS role_name, table_name FROM whole
)
SELECT role_name, table_name, n_rows IS NOT NULL AS allowed,
    coalesce(n_rows, 0) AS n_rows, coalesce(n_columns, 0) AS n_columns
FROM pairs LEFT JOIN given USING (role_name, table_name)
