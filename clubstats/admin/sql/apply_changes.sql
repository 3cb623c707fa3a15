WITH entries AS (
    SELECT *, NULL AS seq, 'U' AS op FROM payments
    UNION ALL
    SELECT row_id, member_id, paid_on, amount, pay_method, concept, seq, op FROM change_log
)
SELECT * EXCLUDE (seq, op) FROM entries
QUALIFY row_number() OVER (PARTITION BY payment_id ORDER BY seq DESC NULLS LAST) = 1 AND op <> 'D'
