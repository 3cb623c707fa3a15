WITH entries AS (
    SELECT payment_id, amount, NULL AS ts, NULL AS seq, 'U' AS op FROM payments
    UNION ALL
    SELECT row_id, amount, ts, seq, op FROM change_log WHERE ts < TIMESTAMPTZ '2025-01-19 00:00:00+00'
), payments_then AS (
    SELECT * FROM entries
    QUALIFY row_number() OVER (PARTITION BY payment_id ORDER BY ts DESC NULLS LAST, seq DESC) = 1 AND op <> 'D'
), measured (table_name, n_rows, min_key, max_key, money) AS (
    SELECT 'members', count(*), min(member_id), max(member_id), coalesce(sum(balance), 0) FROM members
    UNION ALL SELECT 'payments', count(*), min(payment_id), max(payment_id), coalesce(sum(amount), 0) FROM payments_then
    UNION ALL SELECT 'invoices', count(*), min(invoice_id), max(invoice_id), coalesce(sum(total), 0) FROM invoices
    UNION ALL SELECT 'trainers', count(*), min(trainer_id), max(trainer_id), NULL FROM trainers
    UNION ALL SELECT 'classes', count(*), min(class_id), max(class_id), NULL FROM classes
    UNION ALL SELECT 'spaces', count(*), min(space_id), max(space_id), NULL FROM spaces
    UNION ALL SELECT 'schedules', count(*), min(schedule_id), max(schedule_id), NULL FROM schedules
    UNION ALL SELECT 'enrollments', count(*), min(enrollment_id), max(enrollment_id), NULL FROM enrollments
)
SELECT table_name, n_rows, min_key, max_key, money::DECIMAL(28, 2) AS money_total
FROM measured
