WITH paid AS (
    SELECT member_id, segment, count(payment_id) AS n_payments,
        coalesce(sum(amount), 0)::DECIMAL(28, 2) AS total_paid, max(paid_on) AS last_paid_on
    FROM members LEFT JOIN payments USING (member_id) GROUP BY 1, 2
), asked AS (
    SELECT member_id, count(enrollment_id) AS n_enrollments, max(enrolled_on) AS last_enrolled_on
    FROM members LEFT JOIN enrollments USING (member_id) GROUP BY 1
), favourite AS (
    SELECT member_id, class_id, count(*) OVER (PARTITION BY member_id) AS n
    FROM enrollments JOIN schedules USING (schedule_id) JOIN classes USING (class_id)
    GROUP BY 1, 2
    QUALIFY row_number() OVER (PARTITION BY member_id ORDER BY count(*) DESC, class_id) = 1
)
SELECT paid.*, n_enrollments, last_enrolled_on, coalesce(n, 0) AS n_classes, class_id AS favourite_class_id,
    dense_rank() OVER (ORDER BY total_paid DESC) AS spend_rank
FROM paid JOIN asked USING (member_id) LEFT JOIN favourite USING (member_id)
