WITH entries AS (
    SELECT *, NULL AS seq, 'U' AS op FROM payments
    UNION ALL
    SELECT row_id, member_id, paid_on, amount, pay_method, concept, seq, op FROM change_log
), sides AS (
    SELECT *, false AS is_after FROM payments
    UNION ALL
    SELECT * EXCLUDE (seq, op), true FROM entries
    QUALIFY row_number() OVER (PARTITION BY payment_id ORDER BY seq DESC NULLS LAST) = 1 AND op <> 'D'
), compared AS (
    SELECT *, count(*) OVER (PARTITION BY payment_id, member_id, paid_on, amount, pay_method, concept) AS n_sides
    FROM sides
)
SELECT coalesce(strftime(paid_on, '%Y-%m'), '(none)') AS month,
    count(*) FILTER (NOT is_after) AS n_before,
    count(*) FILTER (is_after) AS n_after,
    coalesce(sum(amount) FILTER (NOT is_after), 0)::DECIMAL(28, 2) AS revenue_before,
    coalesce(sum(amount) FILTER (is_after), 0)::DECIMAL(28, 2) AS revenue_after,
    min(n_sides) = 1 AS changed
FROM compared
GROUP BY 1
