WITH entries AS (
    SELECT member_id, NULL AS seq, 'U' AS op, member_name, email, segment, joined_on, balance FROM members
    UNION
    SELECT member_id, seq, op, member_name, email, segment, NULL, balance FROM member_edits
), since_last_delete AS (
    SELECT * FROM entries
    QUALIFY NOT bool_or(op = 'D') OVER (PARTITION BY member_id ORDER BY seq DESC NULLS LAST)
)
SELECT member_id,
    any_value(member_name ORDER BY seq DESC NULLS LAST) AS member_name,
    any_value(email ORDER BY seq DESC NULLS LAST) AS email,
    any_value(segment ORDER BY seq DESC NULLS LAST) AS segment,
    max(joined_on) AS joined_on,
    any_value(balance ORDER BY seq DESC NULLS LAST) AS balance
FROM since_last_delete
GROUP BY member_id
