WITH booked AS (
    SELECT *, unnest(['trainer', 'space']) AS resource, unnest([trainer_id, space_id]) AS resource_id
    FROM schedules WHERE starts_at < ends_at
)
SELECT resource, a.schedule_id AS schedule_a, b.schedule_id AS schedule_b, resource_id,
    greatest(a.starts_at, b.starts_at) AS overlap_from, least(a.ends_at, b.ends_at) AS overlap_to
FROM booked a JOIN booked b USING (resource, resource_id)
WHERE a.schedule_id < b.schedule_id AND a.starts_at < b.ends_at AND b.starts_at < a.ends_at
