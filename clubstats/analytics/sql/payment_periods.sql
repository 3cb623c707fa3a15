SELECT payment_id, amount,
    paid_on AS day_start,
    date_trunc('week', paid_on)::DATE AS week_start,
    date_trunc('month', paid_on)::DATE AS month_start,
    date_trunc('quarter', paid_on)::DATE AS quarter_start,
    date_trunc('year', paid_on)::DATE AS year_start
FROM payments
