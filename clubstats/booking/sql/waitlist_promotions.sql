WITH queued AS (
    SELECT enrollment_id, schedule_id, member_id, capacity,
        row_number() OVER (PARTITION BY schedule_id ORDER BY enrolled_on NULLS LAST, enrollment_id) AS old_position
    FROM enrollments JOIN schedules USING (schedule_id)
)
SELECT enrollment_id, schedule_id, member_id, old_position,
    row_number() OVER (PARTITION BY schedule_id ORDER BY old_position) AS new_position
FROM queued
WHERE NOT EXISTS (
    SELECT 1 FROM audit_events
    WHERE row_id = enrollment_id AND succeeded AND action = 'DELETE' AND table_name = 'enrollments'
)
QUALIFY old_position > capacity AND new_position <= capacity
