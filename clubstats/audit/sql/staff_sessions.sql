WITH used AS (
    SELECT DISTINCT event_id, ts, principal_id, client_host, action, succeeded FROM audit_events
    WHERE principal_id IS NOT NULL AND (action <> 'LOGIN' OR succeeded)
), marked AS (
    SELECT *, action = 'LOGIN' OR lag(action) OVER timeline = 'LOGOUT'
        OR epoch_us(ts) - epoch_us(lag(ts) OVER timeline) > 3600000000 AS opens
    FROM used
    WINDOW timeline AS (PARTITION BY principal_id, client_host ORDER BY ts, event_id)
), numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY principal_id, client_host ORDER BY ts, event_id) AS session_no
    FROM marked
)
SELECT first(event_id ORDER BY ts, event_id) AS first_event_id, principal_id, client_host,
    min(ts) AS started_at, max(ts) AS ended_at,
    first(action ORDER BY ts, event_id) = 'LOGIN' AS has_login,
    count(*) AS n_events,
    count(*) FILTER (succeeded AND action IN ('INSERT', 'UPDATE', 'DELETE')) AS n_writes,
    count(*) FILTER (NOT succeeded) AS n_failed
FROM numbered
GROUP BY principal_id, client_host, session_no
