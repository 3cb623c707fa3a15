SELECT class_id, class_name, count(enrollment_id) AS n_enrollments
FROM classes LEFT JOIN schedules USING (class_id) LEFT JOIN enrollments USING (schedule_id)
GROUP BY class_id, class_name
