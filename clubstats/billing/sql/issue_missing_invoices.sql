SELECT payment_id,
    (SELECT coalesce(max(invoice_id), 0) FROM invoices) + row_number() OVER (ORDER BY paid_on, payment_id) AS invoice_id,
    DATE '2025-01-01' AS issued_on, amount AS total
FROM payments ANTI JOIN invoices USING (payment_id)
WHERE paid_on IS NOT NULL AND amount IS NOT NULL
