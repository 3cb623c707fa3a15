SELECT schedule_id, class_id, class_name, trainer_id, trainer_name, space_id, space_name,
    starts_at, ends_at, capacity, capacity > max_people AS over_room_limit
FROM schedules
LEFT JOIN classes USING (class_id)
LEFT JOIN trainers USING (trainer_id)
LEFT JOIN spaces USING (space_id)
