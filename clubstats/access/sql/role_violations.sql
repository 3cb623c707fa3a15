SELECT DISTINCT event_id, ts, principal_id, role_name, action, table_name, succeeded,
    CASE WHEN role_name IS NULL OR role_name NOT IN ('manager', 'reception', 'trainer') THEN 'unknown_role'
         WHEN role_name = 'reception' AND table_name = 'trainers' THEN 'table_denied'
         WHEN role_name = 'trainer' AND table_name NOT IN ('classes', 'spaces', 'schedules', 'enrollments', 'members')
            THEN 'table_denied'
         WHEN role_name = 'trainer' AND table_name = 'enrollments' AND trainer_id <> principal_id
            THEN 'foreign_row' END AS reason
FROM audit_events LEFT JOIN enrollments ON enrollment_id = row_id LEFT JOIN schedules USING (schedule_id)
WHERE table_name IS NOT NULL AND reason IS NOT NULL
