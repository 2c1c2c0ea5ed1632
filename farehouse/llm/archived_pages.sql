WITH payloads AS (
    SELECT page_id, coalesce(html, '') AS payload, sha1(payload) AS digest,
           nullif(min(page_id) OVER (PARTITION BY payload), page_id) AS refers_to
    FROM pages
), digits AS (
    -- Five hexadecimal digits make four in base 32.
    SELECT *,
           [(('0x' || substr(digest, 1 + 5 * (n // 4), 5))::INT >> (15 - 5 * (n % 4))) & 31
            FOR n IN range(32)] AS base32
    FROM payloads
)
SELECT page_id, strlen(payload) AS payload_bytes,
       array_to_string([substr('ABCDEFGHIJKLMNOPQRSTUVWXYZ234567', n + 1, 1) FOR n IN base32], '') AS payload_digest,
       if(refers_to IS NULL, 'response', 'revisit') AS record_type, refers_to
FROM digits
