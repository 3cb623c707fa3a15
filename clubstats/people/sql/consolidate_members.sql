WITH RECURSIVE details AS (
    SELECT member_id, unnest([1, 2, 3]) AS kind,
        unnest([
            lower(trim(email, ' ')), lower(trim(national_id, ' ')), regexp_replace(phone, '[^0-9]', '', 'g')
        ]) AS detail
    FROM members
), usable AS (
    SELECT * FROM details WHERE detail <> '' QUALIFY count(*) OVER (PARTITION BY kind, detail) <= 20
), links AS (
    SELECT DISTINCT a.member_id AS one, b.member_id AS other FROM usable a JOIN usable b USING (kind, detail)
), reached (member_id, other) AS (
    SELECT member_id, member_id FROM members
    UNION
    SELECT member_id, links.other FROM reached JOIN links ON links.one = reached.other
), persons AS (
    SELECT member_id, min(other) AS person_id FROM reached GROUP BY 1
), paid AS (
    SELECT member_id, count(*) AS n_paid, sum(amount) AS amount FROM payments GROUP BY 1
), enrolled AS (
    SELECT member_id, count(*) AS n_enrolled FROM enrollments GROUP BY 1
)
SELECT person_id AS member_id, count(*) AS n_records,
    any_value(member_name ORDER BY members.member_id DESC) AS member_name,
    any_value(segment ORDER BY members.member_id DESC) AS segment,
    min(joined_on) AS joined_on, sum(balance)::DECIMAL(28, 2) AS balance,
    coalesce(sum(n_paid), 0)::BIGINT AS n_payments, coalesce(sum(n_enrolled), 0)::BIGINT AS n_enrollments,
    coalesce(sum(amount), 0)::DECIMAL(28, 2) AS total_paid
FROM members JOIN persons USING (member_id) LEFT JOIN paid USING (member_id) LEFT JOIN enrolled USING (member_id)
GROUP BY person_id
