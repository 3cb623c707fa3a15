WITH calendar AS (
    SELECT unnest(generate_series(min(enrolled_on), max(enrolled_on), INTERVAL 1 DAY))::DATE AS day FROM enrollments
), grains AS (
    SELECT day, unnest(['day', 'week', 'month', 'quarter', 'year']) AS grain FROM calendar
)
SELECT grain, date_trunc(grain, day)::DATE AS period, count(enrollment_id) AS n_enrollments
FROM grains LEFT JOIN enrollments ON enrolled_on = day
GROUP BY 1, 2
