WITH queued AS (
    SELECT enrollment_id, capacity,
        row_number() OVER (PARTITION BY schedule_id ORDER BY enrolled_on NULLS LAST, enrollment_id) AS queue_position
    FROM enrollments JOIN schedules USING (schedule_id)
)
SELECT enrollment_id, schedule_id, member_id, queue_position,
    CASE WHEN queue_position IS NULL THEN 'no_schedule'
         WHEN capacity IS NULL OR queue_position <= capacity THEN 'confirmed'
         ELSE 'waitlisted' END AS status
FROM enrollments LEFT JOIN queued USING (enrollment_id)
