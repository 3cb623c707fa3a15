SELECT payment_id, member_id, row_number() OVER lines AS line_no, paid_on, amount,
    (sum(coalesce(amount, 0)) OVER lines)::DECIMAL(28, 2) AS paid_to_date,
    (paid_on - lag(paid_on) OVER lines)::INT AS days_since_previous
FROM payments JOIN members USING (member_id)
WHERE paid_on IS NOT NULL
WINDOW lines AS (PARTITION BY member_id ORDER BY paid_on, payment_id)
