SELECT DISTINCT event_id, ts, principal_id, role_name, succeeded, row_id AS enrollment_id,
    member_id, schedule_id, class_name, starts_at, ts >= starts_at AS after_start
FROM audit_events
LEFT JOIN enrollments ON enrollments.enrollment_id = row_id
LEFT JOIN schedules USING (schedule_id)
LEFT JOIN classes USING (class_id)
WHERE action = 'DELETE' AND table_name = 'enrollments'
