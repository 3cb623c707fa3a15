WITH daily AS (
    SELECT principal_id, make_timestamp(epoch_us(ts))::DATE AS day,
        count(DISTINCT event_id) FILTER (
            succeeded AND table_name = 'payments' AND action IN ('UPDATE', 'DELETE')
        ) AS n_changes
    FROM audit_events WHERE role_name = 'reception' AND principal_id IS NOT NULL
    GROUP BY 1, 2
), norms AS (
    SELECT principal_id, median(n_changes::DOUBLE) AS usual, mad(n_changes::DOUBLE) AS spread FROM daily GROUP BY 1
)
SELECT *, (n_changes - usual) / greatest(spread, 1) AS score, score > 5 AS flagged
FROM daily JOIN norms USING (principal_id)
