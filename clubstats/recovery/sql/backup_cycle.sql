WITH entries AS (
    SELECT *, TIMESTAMP '-infinity' AS made_at, NULL AS seq, 'U' AS op FROM payments
    UNION
    SELECT row_id, member_id, paid_on, amount, pay_method, concept, make_timestamp(epoch_us(ts)), seq, op
    FROM change_log
), versions AS (
    SELECT *, lead(made_at, 1, TIMESTAMP 'infinity') OVER (PARTITION BY payment_id ORDER BY made_at, seq) AS ended_at
    FROM entries
    QUALIFY op <> 'D'
), due AS (
    SELECT due_at,
        CASE WHEN hour(due_at) > 0 THEN 'log'
             WHEN isodow(due_at) = 7 OR due_at = TIMESTAMP '2025-01-01' THEN 'full'
             ELSE 'diff' END AS kind
    FROM generate_series(TIMESTAMP '2025-01-01', TIMESTAMP '2025-02-01', INTERVAL 1 HOUR) AS hourly (due_at)
    WHERE hour(due_at) = 0 OR hour(due_at) BETWEEN 7 AND 22
), planned AS (
    SELECT *, (
        SELECT max(due_at) FROM due earlier
        WHERE earlier.due_at < due.due_at AND earlier.kind = CASE due.kind WHEN 'diff' THEN 'full' WHEN 'log' THEN 'log' END
    ) AS rests_on
    FROM due
), differing AS (
    SELECT due_at, payment_id
    FROM planned JOIN versions
        ON (made_at < due_at AND due_at <= ended_at) <> (made_at < rests_on AND rests_on <= ended_at)
    WHERE kind = 'diff'
    GROUP BY due_at, payment_id, member_id, paid_on, amount, pay_method, concept
    HAVING count(*) = 1
)
SELECT to_timestamp(epoch(due_at)) AS backup_at, kind, to_timestamp(epoch(rests_on)) AS base_at,
    CASE kind
        WHEN 'full' THEN (SELECT count(*) FROM versions WHERE made_at < p.due_at AND p.due_at <= ended_at)
        WHEN 'diff' THEN (SELECT count(DISTINCT payment_id) FROM differing WHERE differing.due_at = p.due_at)
        ELSE (SELECT count(seq) FROM entries WHERE made_at < p.due_at AND made_at >= coalesce(p.rests_on, made_at))
    END AS n_rows
FROM planned p
