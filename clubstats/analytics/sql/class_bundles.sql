WITH taken AS (
    SELECT DISTINCT member_id, class_id
    FROM enrollments JOIN schedules USING (schedule_id) JOIN classes USING (class_id)
    WHERE member_id IS NOT NULL
), items AS (
    SELECT *, (SELECT count(DISTINCT member_id) FROM taken) AS n, count(*) OVER (PARTITION BY class_id) AS takers
    FROM taken
), combined AS (
    SELECT [a.class_id, b.class_id] AS ids, a.n, (a.takers / a.n) * (b.takers / a.n) AS by_chance
    FROM items a JOIN items b ON a.member_id = b.member_id AND a.class_id < b.class_id
    UNION ALL
    SELECT [a.class_id, b.class_id, c.class_id], a.n, (a.takers / a.n) * (b.takers / a.n) * (c.takers / a.n)
    FROM items a
    JOIN items b ON a.member_id = b.member_id AND a.class_id < b.class_id
    JOIN items c ON b.member_id = c.member_id AND b.class_id < c.class_id
)
SELECT array_to_string(ids, ',') AS class_ids, len(ids)::INT AS n_classes, count(*) AS n_members,
    count(*) / n / by_chance AS lift
FROM combined
GROUP BY ids, n, by_chance
HAVING count(*) >= 2 AND count(*) * 20 >= n
