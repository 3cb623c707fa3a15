WITH months AS (
    SELECT unnest(generate_series(date_trunc('month', min(paid_on)), max(paid_on), INTERVAL 1 MONTH))::DATE AS month
    FROM payments
), active AS (
    SELECT member_id, date_trunc('month', paid_on)::DATE AS month, coalesce(sum(amount), 0) AS paid
    FROM payments WHERE paid_on IS NOT NULL GROUP BY 1, 2
), payers AS (
    SELECT member_id, min(month) AS first_month FROM active GROUP BY 1
), causes AS (
    SELECT m.month, coalesce(cur.paid, 0) - coalesce(prev.paid, 0) AS change,
        CASE WHEN p.member_id IS NULL THEN 'unassigned'
             WHEN m.month = p.first_month THEN 'new'
             WHEN prev.paid IS NULL THEN 'returning'
             WHEN cur.paid IS NULL THEN 'lost'
             WHEN cur.paid > prev.paid THEN 'growth'
             ELSE 'decline' END AS cause
    FROM months m
    JOIN payers p ON p.first_month <= m.month
    LEFT JOIN active cur ON cur.member_id IS NOT DISTINCT FROM p.member_id AND cur.month = m.month
    LEFT JOIN active prev ON prev.member_id IS NOT DISTINCT FROM p.member_id
        AND prev.month = m.month - INTERVAL 1 MONTH
)
SELECT month,
    sum(if(cause = 'new', change, 0))::DECIMAL(28, 2) AS from_new,
    sum(if(cause = 'returning', change, 0))::DECIMAL(28, 2) AS from_returning,
    sum(if(cause = 'growth', change, 0))::DECIMAL(28, 2) AS from_growth,
    sum(if(cause = 'decline', change, 0))::DECIMAL(28, 2) AS from_decline,
    sum(if(cause = 'lost', change, 0))::DECIMAL(28, 2) AS from_lost,
    sum(if(cause = 'unassigned', change, 0))::DECIMAL(28, 2) AS from_unassigned,
    sum(change)::DECIMAL(28, 2) AS delta
FROM causes
GROUP BY month
