SELECT member_id, arg_max(ts, seq) AS deleted_at,
    (SELECT count(*) FROM enrollments e WHERE e.member_id = m.member_id) AS n_enrollments_removed,
    (SELECT count(*) FROM payments p WHERE p.member_id = m.member_id) AS n_payments_detached,
    (SELECT coalesce(sum(amount), 0) FROM payments p WHERE p.member_id = m.member_id)::DECIMAL(28, 2) AS amount_detached
FROM members m JOIN member_edits USING (member_id)
GROUP BY m.member_id
HAVING arg_max(op, seq) = 'D'
