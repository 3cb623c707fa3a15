WITH payloads AS (
    SELECT page_id, coalesce(html, '') AS html, max(page_id) OVER (PARTITION BY coalesce(html, '')) AS response_id
    FROM pages
)
SELECT page_id, strlen(html) AS payload_bytes,
    array_to_string(
        [
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ234567'[(('0x' || substr(sha1(html), 1 + n // 8 * 10, 10))::BIGINT >> (35 - n % 8 * 5)) % 32 + 1]
            FOR n IN range(32)
        ],
        ''
    ) AS payload_digest,
    CASE WHEN page_id IS DISTINCT FROM response_id THEN 'revisit' ELSE 'response' END AS record_type,
    CASE WHEN page_id IS DISTINCT FROM response_id THEN response_id END AS refers_to
FROM payloads
