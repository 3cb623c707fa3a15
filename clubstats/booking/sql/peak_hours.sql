WITH sessions AS (
    SELECT schedule_id, class_id, capacity, make_timestamp(epoch_us(starts_at)) AS starts, count(enrollment_id) AS asked
    FROM schedules LEFT JOIN enrollments USING (schedule_id)
    WHERE starts_at IS NOT NULL AND capacity > 0
    GROUP BY ALL
)
SELECT coalesce(category, '(none)') AS category, isodow(starts)::INT AS weekday, hour(starts)::INT AS start_hour,
    count(*) AS n_sessions, sum(capacity)::BIGINT AS n_seats, sum(asked)::BIGINT AS n_requests,
    sum(greatest(asked - capacity, 0))::BIGINT AS n_waitlisted,
    sum(least(asked, capacity))::DOUBLE * 100 / sum(capacity) AS fill_pct
FROM sessions LEFT JOIN classes USING (class_id)
GROUP BY 1, 2, 3
