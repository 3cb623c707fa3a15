SELECT enrollment_id, trainer_id, schedule_id, starts_at, member_id,
    regexp_replace(member_name, '[^ ]', '*', 'g') AS masked_name, segment
FROM enrollments JOIN schedules USING (schedule_id) JOIN trainers USING (trainer_id) LEFT JOIN members USING (member_id)
