WITH entries AS (
    SELECT *, NULL AS last_seq, 'U' AS op FROM payments
    UNION ALL
    SELECT row_id, member_id, paid_on, amount, pay_method, concept, seq, op FROM change_log
)
SELECT * EXCLUDE (op) FROM entries
QUALIFY row_number() OVER (PARTITION BY payment_id ORDER BY last_seq DESC NULLS LAST) = 1 AND op <> 'D'
