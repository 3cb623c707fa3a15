WITH failures AS (
    SELECT DISTINCT event_id, ts, client_host, principal_id
    FROM audit_events WHERE action = 'LOGIN' AND NOT succeeded AND client_host IS NOT NULL
), gaps AS (
    SELECT *, epoch_us(ts) - epoch_us(lag(ts) OVER (PARTITION BY client_host ORDER BY ts)) AS gap FROM failures
), numbered AS (
    SELECT *, count(*) FILTER (gap > 300000000) OVER (PARTITION BY client_host ORDER BY ts) AS burst FROM gaps
)
SELECT client_host, min(ts) AS first_at, max(ts) AS last_at, count(*) AS n_failures,
    count(DISTINCT principal_id) AS n_principals, count(*) - count(principal_id) AS n_unknown
FROM numbered
GROUP BY client_host, burst
HAVING count(*) >= 5
