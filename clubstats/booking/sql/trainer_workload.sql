WITH sessions AS (
    SELECT schedule_id, trainer_id, date_trunc('month', make_timestamp(epoch_us(starts_at)))::DATE AS month,
        epoch_us(ends_at) - epoch_us(starts_at) AS micros
    FROM schedules JOIN trainers USING (trainer_id) WHERE starts_at < ends_at
), taught AS (
    SELECT trainer_id, month, count(*) AS n_sessions, sum(micros) / 3.6e9 AS hours FROM sessions GROUP BY 1, 2
), audience AS (
    SELECT trainer_id, month, count(enrollment_id) AS n_enrollments, count(DISTINCT member_id) AS n_members,
        100 * avg(attended::INT) AS attendance_pct
    FROM sessions LEFT JOIN enrollments USING (schedule_id)
    GROUP BY 1, 2
)
SELECT * FROM taught JOIN audience USING (trainer_id, month)
