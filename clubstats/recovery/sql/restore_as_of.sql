WITH entries AS (
    SELECT *, NULL AS ts, NULL AS seq, 'U' AS op FROM payments
    UNION ALL
    SELECT row_id, member_id, paid_on, amount, pay_method, concept, ts, seq, op
    FROM change_log WHERE ts < TIMESTAMPTZ '2025-01-22 15:30:00+00'
)
SELECT * EXCLUDE (ts, seq, op) FROM entries
QUALIFY row_number() OVER (PARTITION BY payment_id ORDER BY ts DESC NULLS LAST, seq DESC) = 1 AND op <> 'D'
