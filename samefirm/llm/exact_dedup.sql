-- For each document, the first of those with the same text but for their blanks.
SELECT
    doc_id,
    min(doc_id) OVER equals AS keep_id,
    count(*) OVER equals AS group_size,
    doc_id = keep_id AS kept,
    sha256(content) AS text_sha256
FROM (
    SELECT doc_id, regexp_replace(coalesce(text, ''), '[ \t-\r]+', ' ', 'g') AS content
    FROM documents
)
WINDOW equals AS (PARTITION BY content)
