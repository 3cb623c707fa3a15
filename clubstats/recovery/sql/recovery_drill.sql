WITH entries AS (
    SELECT *, TIMESTAMPTZ '-infinity' AS ts, NULL AS seq, 'U' AS op FROM payments
    UNION ALL
    SELECT row_id, member_id, paid_on, amount, pay_method, concept, ts, seq, op FROM change_log
), recovered AS (
    SELECT * EXCLUDE (ts, seq, op) FROM entries WHERE ts < TIMESTAMPTZ '2025-01-22 22:00:00+00'
    QUALIFY row_number() OVER (PARTITION BY payment_id ORDER BY ts DESC, seq DESC) = 1 AND op <> 'D'
), at_crash AS (
    SELECT * EXCLUDE (ts, seq, op) FROM entries WHERE ts < TIMESTAMPTZ '2025-01-23 06:30:00+00'
    QUALIFY row_number() OVER (PARTITION BY payment_id ORDER BY ts DESC, seq DESC) = 1 AND op <> 'D'
)
SELECT payment_id,
    CASE WHEN recovered.payment_id IS NULL THEN 'missing'
         WHEN at_crash.payment_id IS NULL THEN 'undeleted'
         ELSE 'stale' END AS loss,
    recovered.amount AS recovered_amount, at_crash.amount AS true_amount,
    TIMESTAMPTZ '2025-01-22 22:00:00+00' AS recovered_to
FROM recovered FULL JOIN at_crash USING (payment_id)
WHERE payment_id NOT IN (SELECT payment_id FROM (SELECT * FROM recovered INTERSECT SELECT * FROM at_crash))
