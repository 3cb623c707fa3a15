WITH entries AS (
    SELECT payment_id, member_id, paid_on, amount, NULL AS principal_id, NULL AS ts, NULL AS seq, 'U' AS op FROM payments
    UNION
    SELECT row_id, member_id, paid_on, amount, principal_id, ts, seq, op FROM change_log
)
SELECT payment_id, count(*) FILTER (op <> 'D') OVER history AS version, member_id, paid_on, amount,
    principal_id AS changed_by, ts AS valid_from, lead(ts) OVER history AS valid_to
FROM entries
WINDOW history AS (PARTITION BY payment_id ORDER BY ts NULLS FIRST, seq)
QUALIFY op <> 'D'
