WITH successes AS (
    SELECT DISTINCT principal_id, client_host, ts FROM audit_events WHERE action = 'LOGIN' AND succeeded
)
SELECT event_id, f.ts, f.principal_id, f.client_host, max(s.ts) AS last_success_at,
    coalesce(bool_or(s.client_host = f.client_host), false) AS known_host
FROM audit_events f LEFT JOIN successes s ON s.principal_id = f.principal_id AND s.ts < f.ts
WHERE action = 'LOGIN' AND NOT succeeded
GROUP BY 1, 2, 3, 4
