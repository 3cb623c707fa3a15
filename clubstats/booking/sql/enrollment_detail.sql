SELECT enrollment_id, member_id, schedule_id, enrolled_on, class_id, class_name, category, trainer_id, starts_at
FROM enrollments JOIN schedules USING (schedule_id) JOIN classes USING (class_id)
