SELECT DISTINCT trainer_id AS for_trainer_id, member_id,
    regexp_replace(member_name, '[^ ]', '*', 'g') AS member_name, segment
FROM trainers JOIN schedules USING (trainer_id) JOIN enrollments USING (schedule_id) JOIN members USING (member_id)
