WITH charges AS (
    SELECT payment_id, member_id, paid_on, amount, concept,
        paid_on - lag(paid_on) OVER (PARTITION BY member_id, amount, concept ORDER BY paid_on, payment_id) AS gap
    FROM payments LEFT JOIN members USING (member_id)
    WHERE member_id IS NOT NULL AND paid_on IS NOT NULL AND amount > 0 AND segment IS DISTINCT FROM 'walk_in'
), runs AS (
    SELECT *, count(*) FILTER (gap > 2) OVER (PARTITION BY member_id, amount, concept ORDER BY paid_on, payment_id) AS run
    FROM charges
)
SELECT payment_id, member_id, paid_on, amount,
    first_value(payment_id) OVER in_run AS first_payment_id,
    (paid_on - first_value(paid_on) OVER in_run)::INT AS days_after
FROM runs
WINDOW in_run AS (PARTITION BY member_id, amount, concept, run ORDER BY paid_on, payment_id)
QUALIFY payment_id <> first_payment_id
