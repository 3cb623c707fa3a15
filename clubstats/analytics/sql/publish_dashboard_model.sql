WITH member_keys AS (SELECT member_id, row_number() OVER (ORDER BY member_id) AS member_key FROM members),
    class_keys AS (SELECT class_id, row_number() OVER (ORDER BY class_id) AS class_key FROM classes),
    trainer_keys AS (SELECT trainer_id, row_number() OVER (ORDER BY trainer_id) AS trainer_key FROM trainers),
    space_keys AS (SELECT space_id, row_number() OVER (ORDER BY space_id) AS space_key FROM spaces)
SELECT 'enrollment' AS fact, enrollment_id AS row_id, coalesce(strftime(enrolled_on, '%Y%m%d')::INT, 0) AS date_key,
    coalesce(member_key, 0) AS member_key, coalesce(class_key, 0) AS class_key, coalesce(trainer_key, 0) AS trainer_key,
    coalesce(space_key, 0) AS space_key, NULL::DECIMAL(18, 2) AS amount, attended
FROM enrollments
LEFT JOIN member_keys USING (member_id)
LEFT JOIN schedules USING (schedule_id)
LEFT JOIN class_keys USING (class_id)
LEFT JOIN trainer_keys USING (trainer_id)
LEFT JOIN space_keys USING (space_id)
UNION ALL
SELECT 'payment', payment_id, coalesce(strftime(paid_on, '%Y%m%d')::INT, 0), coalesce(member_key, 0),
    NULL, NULL, NULL, amount, NULL
FROM payments LEFT JOIN member_keys USING (member_id)
