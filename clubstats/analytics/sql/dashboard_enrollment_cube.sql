WITH labelled AS (
    SELECT member_id, attended,
        coalesce(strftime(enrolled_on, '%Y-%m'), '(none)') AS in_month,
        coalesce(category || if(starts_with(category, '(all)'), '*', ''), '(none)') AS of_category,
        coalesce(segment || if(starts_with(segment, '(all)'), '*', ''), '(none)') AS of_segment,
        coalesce(channel || if(starts_with(channel, '(all)'), '*', ''), '(none)') AS by_channel
    FROM enrollments
    LEFT JOIN schedules USING (schedule_id)
    LEFT JOIN classes USING (class_id)
    LEFT JOIN members USING (member_id)
)
SELECT coalesce(in_month, '(all)') AS month, coalesce(of_category, '(all)') AS category,
    coalesce(of_segment, '(all)') AS segment, coalesce(by_channel, '(all)') AS channel,
    count(*) AS n_enrollments, count(*) FILTER (attended) AS n_attended, count(DISTINCT member_id) AS n_members
FROM labelled
GROUP BY CUBE (in_month, of_category, of_segment, by_channel)
HAVING count(*) > 0
