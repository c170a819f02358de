-- Each document's words, as they stand and with A to Z in lower case.
SELECT
    doc_id,
    coalesce(text, '') AS text,
    regexp_extract_all(coalesce(text, ''), '[^ \t-\r]+') AS words,
    [
        translate(word, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
        FOR word IN words
    ] AS lowered
FROM documents
