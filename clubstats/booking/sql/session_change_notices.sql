WITH sessions AS (
    SELECT schedule_id, NULL AS ts, NULL AS seq, 'U' AS op, starts_at, ends_at, space_id, trainer_id FROM schedules
    UNION
    SELECT row_id, ts, seq, op, starts_at, ends_at, space_id, trainer_id FROM schedule_log
), changes AS (
    SELECT seq, ts, schedule_id,
        CASE
            WHEN op = 'D' THEN 'cancelled'
            WHEN starts_at IS DISTINCT FROM lag(starts_at) OVER w OR ends_at IS DISTINCT FROM lag(ends_at) OVER w THEN 'moved'
            WHEN space_id IS DISTINCT FROM lag(space_id) OVER w THEN 'room'
            WHEN trainer_id IS DISTINCT FROM lag(trainer_id) OVER w THEN 'trainer'
        END AS kind,
        lag(if(op = 'D', NULL, starts_at)) OVER w AS old_starts_at,
        if(op = 'D', NULL, starts_at) AS new_starts_at
    FROM sessions
    WINDOW w AS (PARTITION BY schedule_id ORDER BY ts NULLS FIRST, seq)
), requests AS (
    SELECT enrollment_id, NULL AS since, NULL AS seq, 'U' AS op, member_id, schedule_id FROM enrollments
    UNION
    SELECT row_id, ts, seq, op, member_id, schedule_id FROM enrollment_log
), bookings AS (
    SELECT op, member_id, schedule_id, since,
        lead(since) OVER (PARTITION BY enrollment_id ORDER BY since NULLS FIRST, seq) AS ended
    FROM requests
)
SELECT DISTINCT seq, member_id, ts, schedule_id, kind, old_starts_at, new_starts_at
FROM changes JOIN bookings USING (schedule_id)
WHERE kind IS NOT NULL AND old_starts_at > ts AND op <> 'D' AND member_id IS NOT NULL
    AND coalesce(since < ts, true) AND coalesce(ts <= ended, true)
