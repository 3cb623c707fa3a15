WITH dues AS (
    SELECT *, paid_on - lag(paid_on) OVER (PARTITION BY member_id ORDER BY paid_on, payment_id) AS gap
    FROM payments WHERE concept = 'dues' AND amount > 0 AND paid_on IS NOT NULL AND member_id IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (gap > 45) OVER (PARTITION BY member_id ORDER BY paid_on, payment_id) AS spell FROM dues
), spells AS (
    SELECT member_id, min(paid_on) AS spell_start, max(paid_on) + 44 AS spell_end,
        count(*) AS n_payments, sum(amount)::DECIMAL(28, 2) AS dues_paid
    FROM numbered GROUP BY member_id, spell
)
SELECT *, (spell_start - lag(spell_end) OVER (PARTITION BY member_id ORDER BY spell_start) - 1)::INT AS days_lapsed
FROM spells
