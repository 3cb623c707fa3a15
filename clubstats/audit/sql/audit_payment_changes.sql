WITH writes AS (
    SELECT DISTINCT event_id, ts, principal_id, action, row_id, succeeded FROM audit_events
    WHERE role_name = 'reception' AND table_name = 'payments' AND action IN ('INSERT', 'UPDATE', 'DELETE')
), logged AS (
    SELECT DISTINCT seq, ts, row_id, principal_id, if(op = 'D', NULL, amount) AS amount_after FROM change_log
), changes AS (
    SELECT logged.*, if(row_number() OVER history = 1, amount, lag(amount_after) OVER history) AS amount_before
    FROM logged LEFT JOIN payments ON payment_id = row_id
    WINDOW history AS (PARTITION BY row_id ORDER BY seq)
)
SELECT w.*, seq, amount_before, amount_after
FROM writes w
LEFT JOIN changes c ON c.row_id = if(w.succeeded, w.row_id, NULL) AND c.principal_id = w.principal_id
    AND epoch_us(c.ts) BETWEEN epoch_us(w.ts) - 5000000 AND epoch_us(w.ts) + 5000000
QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY abs(epoch_us(c.ts) - epoch_us(w.ts)), seq) = 1
