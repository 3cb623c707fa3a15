WITH cleaned AS (
    SELECT member_id, birth_date,
        trim(regexp_replace(lower(strip_accents(member_name)), '[\s\pZ]+', ' ', 'g')) AS name
    FROM members WHERE birth_date <> DATE '1900-01-01'
)
SELECT a.member_id AS member_a, b.member_id AS member_b, birth_date, (a.name <> b.name)::INT AS distance
FROM cleaned a JOIN cleaned b USING (birth_date)
WHERE a.member_id < b.member_id AND a.name <> '' AND b.name <> ''
    -- DuckDB's levenshtein counts bytes, so the place of the one edit is searched for instead.
    AND list_bool_or([
        left(a.name, i) = left(b.name, i) AND (
            substr(a.name, i + 2) IN (substr(b.name, i + 1), substr(b.name, i + 2))
            OR substr(a.name, i + 1) = substr(b.name, i + 2)
        )
        FOR i IN generate_series(0, length(a.name))
    ])
