WITH entries AS (
    SELECT *, NULL AS principal_id, NULL AS ts, NULL AS seq, 'U' AS op FROM payments
    UNION
    SELECT row_id, member_id, paid_on, amount, pay_method, concept, principal_id, ts, seq, op FROM change_log
), versions AS (
    SELECT *, lead(ts) OVER history AS deleted_at, lead(principal_id) OVER history AS deleted_by
    FROM entries
    WINDOW history AS (PARTITION BY payment_id ORDER BY ts NULLS FIRST, seq)
    QUALIFY op <> 'D'
)
SELECT * EXCLUDE (principal_id, ts, seq, op) FROM versions
QUALIFY row_number() OVER (PARTITION BY payment_id ORDER BY ts DESC NULLS LAST, seq DESC) = 1 AND deleted_at IS NOT NULL
