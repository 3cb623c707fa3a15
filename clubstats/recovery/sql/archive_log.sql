WITH changes AS (
    SELECT DISTINCT *, make_timestamp(epoch_us(ts)) AS made_at FROM change_log
)
SELECT seq,
    to_timestamp(epoch(
        CASE WHEN hour(made_at) < 7 THEN made_at::DATE + INTERVAL 7 HOUR
             WHEN hour(made_at) >= 22 THEN made_at::DATE + INTERVAL 31 HOUR
             ELSE date_trunc('hour', made_at) + INTERVAL 1 HOUR END
    )) AS cut_at,
    ts, row_id, op, principal_id, member_id, paid_on, amount, pay_method, concept
FROM changes
