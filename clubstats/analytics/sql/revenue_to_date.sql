WITH calendar AS (
    SELECT unnest(generate_series(min(paid_on), max(paid_on), INTERVAL 1 DAY))::DATE AS day FROM payments
), totals AS (
    SELECT day, coalesce(sum(amount), 0)::DECIMAL(28, 2) AS revenue
    FROM calendar LEFT JOIN payments ON paid_on = day
    GROUP BY day
), running AS (
    SELECT day, revenue,
        (sum(revenue) OVER (PARTITION BY year(day), month(day) ORDER BY day))::DECIMAL(28, 2) AS month_to_date,
        (sum(revenue) OVER (PARTITION BY year(day) ORDER BY day))::DECIMAL(28, 2) AS year_to_date,
        (sum(revenue) OVER (ORDER BY day ROWS 27 PRECEDING))::DECIMAL(28, 2) AS trailing_28_days
    FROM totals
)
SELECT this_year.*, last_year.year_to_date AS prev_year_to_date
FROM running this_year LEFT JOIN running last_year ON last_year.day = this_year.day - INTERVAL 1 YEAR
