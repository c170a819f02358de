-- Each page's payload, and the first page with the same one if it has 100 bytes or more.
WITH payloads AS (
    SELECT page_id, coalesce(html, '') AS payload FROM pages
),
firsts AS (
    SELECT *, min(page_id) OVER (PARTITION BY payload) AS first_id FROM payloads
)
SELECT
    page_id,
    strlen(payload) AS payload_bytes,
    sha256(payload) AS payload_digest,
    if(payload_bytes >= 100 AND first_id < page_id, 'revisit', 'response') AS record_type,
    if(record_type = 'revisit', first_id, NULL) AS refers_to
FROM firsts
