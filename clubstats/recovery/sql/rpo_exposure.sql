WITH changes AS (
    SELECT DISTINCT seq, ts, make_timestamp(epoch_us(ts)) AS made_at FROM change_log
), saved AS (
    SELECT *,
        CASE WHEN hour(made_at) < 7 THEN made_at::DATE + INTERVAL 7 HOUR
             WHEN hour(made_at) >= 22 THEN made_at::DATE + INTERVAL 24 HOUR
             ELSE date_trunc('hour', made_at) + INTERVAL 1 HOUR END AS saved_at
    FROM changes
)
SELECT seq, ts, to_timestamp(epoch(saved_at)) AS next_backup_at,
    CASE WHEN hour(saved_at) > 0 THEN 'log' WHEN isodow(saved_at) = 7 THEN 'full' ELSE 'diff' END AS backup_kind,
    (epoch_us(saved_at) - epoch_us(ts)) / 1e6 AS wait_seconds,
    wait_seconds > 3600 AS exceeds_target
FROM saved
