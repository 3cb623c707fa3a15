WITH entries AS (
    SELECT *, TIMESTAMPTZ '-infinity' AS ts, NULL AS seq, 'U' AS op FROM payments
    UNION ALL
    SELECT row_id, member_id, paid_on, amount, pay_method, concept, ts, seq, op FROM change_log
), earlier AS (
    SELECT * EXCLUDE (ts, seq, op) FROM entries WHERE ts < TIMESTAMPTZ '2025-01-19 00:00:00+00'
    QUALIFY row_number() OVER (PARTITION BY payment_id ORDER BY ts DESC, seq DESC) = 1 AND op <> 'D'
), later AS (
    SELECT * EXCLUDE (ts, seq, op) FROM entries WHERE ts < TIMESTAMPTZ '2025-01-22 00:00:00+00'
    QUALIFY row_number() OVER (PARTITION BY payment_id ORDER BY ts DESC, seq DESC) = 1 AND op <> 'D'
)
SELECT payment_id, if(payment_id IN (SELECT payment_id FROM earlier), 'U', 'I') AS change_kind, * EXCLUDE (payment_id)
FROM (SELECT * FROM later EXCEPT SELECT * FROM earlier)
UNION ALL
SELECT payment_id, 'D', NULL, NULL, NULL, NULL, NULL FROM earlier ANTI JOIN later USING (payment_id)
