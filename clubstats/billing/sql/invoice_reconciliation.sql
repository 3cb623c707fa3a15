WITH findings AS (
    SELECT 'payment' AS record_kind, payment_id AS record_id,
        CASE WHEN count(invoice_id) = 0 THEN 'not_invoiced'
             WHEN count(invoice_id) > 1 THEN 'invoiced_twice'
             WHEN amount IS NULL OR sum(total) IS NULL THEN 'missing_amount'
             WHEN amount <> sum(total) THEN 'amount_differs' END AS problem,
        amount AS paid, sum(total)::DECIMAL(28, 2) AS invoiced
    FROM payments LEFT JOIN invoices USING (payment_id)
    GROUP BY payment_id, amount
    UNION ALL
    SELECT 'invoice', invoice_id, 'no_payment', NULL, total FROM invoices ANTI JOIN payments USING (payment_id)
)
SELECT *, (coalesce(paid, 0) - coalesce(invoiced, 0))::DECIMAL(28, 2) AS difference
FROM findings WHERE problem IS NOT NULL
