WITH standing AS (
    SELECT * FROM enrollments
    WHERE NOT EXISTS (
        SELECT 1 FROM audit_events
        WHERE row_id = enrollment_id AND succeeded AND action = 'DELETE' AND table_name = 'enrollments'
    )
)
SELECT schedule_id, capacity, count(enrollment_id) AS n_requests,
    if(capacity IS NULL, NULL, greatest(capacity - n_requests, 0)) AS seats_left,
    if(capacity IS NULL, 0, greatest(n_requests - greatest(capacity, 0), 0)) AS n_waitlisted
FROM schedules LEFT JOIN standing USING (schedule_id)
GROUP BY schedule_id, capacity
