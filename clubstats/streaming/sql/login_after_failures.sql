WITH logins AS (
    SELECT DISTINCT event_id, ts, principal_id, client_host, succeeded
    FROM audit_events WHERE action = 'LOGIN' AND principal_id IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (succeeded) OVER (PARTITION BY principal_id ORDER BY ts, event_id) AS successes
    FROM logins
)
SELECT s.event_id, s.ts, s.principal_id, s.client_host, count(*) AS n_failures, min(f.ts) AS first_failure_at
FROM numbered s JOIN numbered f ON f.principal_id = s.principal_id AND f.successes = s.successes - 1
WHERE s.succeeded AND NOT f.succeeded AND epoch_us(s.ts) - epoch_us(f.ts) <= 900000000
GROUP BY 1, 2, 3, 4
HAVING count(*) >= 5
