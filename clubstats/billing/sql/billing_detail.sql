WITH latest AS (
    SELECT *, count(*) OVER (PARTITION BY payment_id) AS n
    FROM invoices
    QUALIFY invoice_id = max(invoice_id) OVER (PARTITION BY payment_id)
)
SELECT payment_id, member_id, member_name, segment, paid_on, amount,
    n IS NOT NULL AS invoiced, coalesce(n, 0) AS n_invoices, invoice_id, issued_on, total
FROM payments LEFT JOIN latest USING (payment_id) LEFT JOIN members USING (member_id)
