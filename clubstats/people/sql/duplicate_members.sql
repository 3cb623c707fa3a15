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
)
SELECT member_id, min(other) AS person_id, count(*) AS n_records FROM reached GROUP BY 1
