-- All pairs of one market whose names are at most two edits apart.
WITH named AS (
    SELECT DISTINCT
        primary_domain,
        company_country,
        company_id,
        translate(primary_name, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
            .regexp_replace('[ \t\r\n]+', ' ', 'g')
            .trim(' ') AS name
    FROM ${live_company}
    WHERE primary_domain <> '' AND name <> ''
),
-- DuckDB's distance counts bytes, so each pair's characters are first mapped to single bytes.
pair AS (
    SELECT
        primary_domain,
        company_country,
        a.company_id AS company_id_a,
        b.company_id AS company_id_b,
        a.name AS name_a,
        b.name AS name_b,
        array_to_string(list_distinct(string_split(a.name || b.name, '')), '') AS alphabet,
        array_to_string([chr(CAST(code AS INTEGER)) FOR code IN range(1, 128)], '') AS single_bytes
    FROM named AS a JOIN named AS b USING (primary_domain, company_country)
    WHERE a.company_id < b.company_id
)
SELECT
    primary_domain,
    company_country,
    company_id_a,
    company_id_b,
    CAST(min(levenshtein(
        translate(name_a, alphabet, single_bytes), translate(name_b, alphabet, single_bytes)
    )) AS INTEGER) AS distance
FROM pair
GROUP BY ALL
HAVING distance <= 2
