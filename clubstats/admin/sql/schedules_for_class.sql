SELECT * FROM schedules WHERE class_id IN (SELECT class_id FROM classes WHERE category = 'mind_body')
