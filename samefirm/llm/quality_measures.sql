-- The measures of the quality rules that need no reference, and whether they fail a document.
WITH texts AS ${document_words},
windows AS (
    SELECT doc_id, start, string_agg(word, ' ') OVER ahead AS content
    FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS start FROM texts)
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY start ROWS BETWEEN CURRENT ROW AND 2 FOLLOWING)
    QUALIFY count(*) OVER ahead = 3
),
repeated AS (
    SELECT doc_id, unnest([start, start + 1, start + 2]) AS place
    FROM (FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, content) > 1)
),
lined AS (
    SELECT *, [one FOR one IN split(text, chr(10)) IF regexp_matches(one, '[^ \t-\r]')] AS lines
    FROM texts
)
SELECT
    doc_id,
    len(words) AS n_words,
    length(regexp_replace(text, '[ \t-\r]', '', 'g')) AS word_chars,
    length(regexp_replace(text, '[^#*$%&|<>]', '', 'g')) AS n_symbols,
    len(lines) - len(list_distinct(lines)) AS n_dup_lines,
    coalesce(places, 0) AS n_repeat_words,
    n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM lined
LEFT JOIN (SELECT doc_id, count(DISTINCT place) AS places FROM repeated GROUP BY ALL) USING (doc_id)
