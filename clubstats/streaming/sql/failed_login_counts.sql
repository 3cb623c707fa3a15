WITH failures AS (
    SELECT DISTINCT event_id, principal_id, ts, epoch_us(ts) // 3600000000 * 3600 AS start_second
    FROM audit_events WHERE action = 'LOGIN' AND NOT succeeded
)
SELECT to_timestamp(start_second) AS window_start, principal_id,
    to_timestamp(start_second + 3600) AS window_end, count(*) AS n_failures
FROM failures
WHERE to_timestamp(start_second + 3600 + 600) <= (SELECT max(ts) FROM failures)
GROUP BY start_second, principal_id
