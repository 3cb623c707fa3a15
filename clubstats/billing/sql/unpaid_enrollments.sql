WITH dues AS (
    SELECT DISTINCT member_id, paid_on FROM payments WHERE concept = 'dues' AND amount > 0
)
SELECT enrollment_id, e.member_id, enrolled_on, max(paid_on) AS last_dues_on,
    (enrolled_on - max(paid_on))::INT AS days_since_dues
FROM enrollments e
JOIN members m ON m.member_id = e.member_id
LEFT JOIN dues ON dues.member_id = e.member_id AND paid_on <= enrolled_on
WHERE enrolled_on IS NOT NULL
GROUP BY 1, 2, 3
HAVING last_dues_on IS NULL OR days_since_dues >= 45
