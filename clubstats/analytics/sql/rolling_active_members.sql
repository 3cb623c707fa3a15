WITH visits AS (
    SELECT DISTINCT member_id, enrolled_on FROM enrollments WHERE member_id IS NOT NULL AND enrolled_on IS NOT NULL
), calendar AS (
    SELECT unnest(generate_series(min(enrolled_on), max(enrolled_on), INTERVAL 1 DAY))::DATE AS day FROM visits
)
SELECT day,
    count(DISTINCT member_id) FILTER (enrolled_on = day) AS active_1d,
    count(DISTINCT member_id) FILTER (enrolled_on >= day - 6) AS active_7d,
    count(DISTINCT member_id) AS active_30d
FROM calendar LEFT JOIN visits ON enrolled_on BETWEEN day - 29 AND day
GROUP BY day
