WITH entries AS (
    SELECT member_id, NULL AS ts, NULL AS seq, 'U' AS op, segment FROM members
    UNION
    SELECT member_id, ts, seq, op, if(op = 'D', NULL, segment) FROM member_edits
), lives AS (
    SELECT *, count(*) FILTER (op = 'D') OVER (PARTITION BY member_id ORDER BY ts NULLS FIRST, seq) AS life
    FROM entries
), states AS (
    SELECT member_id, ts, op <> 'D' AS present,
        last_value(segment IGNORE NULLS) OVER (PARTITION BY member_id, life ORDER BY ts NULLS FIRST, seq) AS segment
    FROM lives
    QUALIFY row_number() OVER (PARTITION BY member_id, ts ORDER BY seq DESC) = 1
), turns AS (
    SELECT * FROM states
    WINDOW timeline AS (PARTITION BY member_id ORDER BY ts NULLS FIRST)
    QUALIFY present IS DISTINCT FROM lag(present) OVER timeline OR segment IS DISTINCT FROM lag(segment) OVER timeline
)
SELECT member_id, count(*) FILTER (present) OVER timeline AS version, segment,
    ts AS valid_from, lead(ts) OVER timeline AS valid_to
FROM turns
WINDOW timeline AS (PARTITION BY member_id ORDER BY ts NULLS FIRST)
QUALIFY present
