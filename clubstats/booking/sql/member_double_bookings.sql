WITH booked AS (
    SELECT DISTINCT member_id, schedule_id, starts_at, ends_at
    FROM enrollments JOIN schedules USING (schedule_id) WHERE starts_at < ends_at
)
SELECT member_id, a.schedule_id AS schedule_a, b.schedule_id AS schedule_b,
    greatest(a.starts_at, b.starts_at) AS overlap_from, least(a.ends_at, b.ends_at) AS overlap_to
FROM booked a JOIN booked b USING (member_id)
WHERE a.schedule_id < b.schedule_id AND a.starts_at < b.ends_at AND b.starts_at < a.ends_at
