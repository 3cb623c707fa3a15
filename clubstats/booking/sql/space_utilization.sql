WITH sessions AS (
    SELECT space_id, make_timestamp(epoch_us(starts_at)) AS starts_at, make_timestamp(epoch_us(ends_at)) AS ends_at
    FROM schedules JOIN spaces USING (space_id) WHERE starts_at < ends_at
), by_month AS (
    SELECT *, unnest(range(date_trunc('month', starts_at), ends_at, INTERVAL 1 MONTH)) AS month_start FROM sessions
), pieces AS (
    SELECT space_id, month_start::DATE AS month,
        epoch_us(greatest(starts_at, month_start)) AS opens,
        epoch_us(least(ends_at, month_start + INTERVAL 1 MONTH)) AS closes
    FROM by_month
), measured AS (
    SELECT *,
        max(closes) OVER (
            PARTITION BY space_id, month ORDER BY opens, closes ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
        ) AS covered_until,
        (
            SELECT count(*) FROM pieces other
            WHERE other.space_id = own.space_id AND other.month = own.month
                AND other.opens <= own.opens AND own.opens < other.closes
        ) AS n_open
    FROM pieces own
)
SELECT space_id, month, count(*) AS n_sessions, sum(closes - opens) / 3.6e9 AS booked_hours,
    sum(greatest(closes - greatest(opens, covered_until), 0)) / 3.6e9 AS busy_hours, max(n_open) AS max_concurrent
FROM measured
GROUP BY 1, 2
