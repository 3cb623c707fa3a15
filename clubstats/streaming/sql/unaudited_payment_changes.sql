SELECT DISTINCT seq, ts, row_id, op, principal_id, amount
FROM change_log c
WHERE principal_id IS NOT NULL AND NOT EXISTS (
    SELECT 1 FROM audit_events e
    WHERE e.succeeded AND e.table_name = 'payments' AND e.action IN ('INSERT', 'UPDATE', 'DELETE')
        AND e.row_id = c.row_id AND e.principal_id = c.principal_id
        AND abs(epoch_us(e.ts) - epoch_us(c.ts)) <= 5000000
)
