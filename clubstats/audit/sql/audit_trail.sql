SELECT DISTINCT event_id, ts, principal_id, role_name, action, table_name, row_id, succeeded, client_host,
    CASE WHEN role_name = 'reception' AND table_name = 'payments' AND action IN ('INSERT', 'UPDATE', 'DELETE')
            THEN 'financial'
         WHEN action = 'DELETE' AND table_name = 'enrollments' THEN 'integrity'
         WHEN action = 'LOGIN' AND NOT succeeded THEN 'access' END AS tag
FROM audit_events
WHERE tag IS NOT NULL
