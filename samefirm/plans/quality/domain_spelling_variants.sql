-- The spellings of domains that are stored in several.
WITH spelled AS (
    SELECT
        spelling,
        translate(
            trim(spelling, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'
        )
            .regexp_replace('^https?://', '')
            .regexp_replace('^www\.', '')
            .split_part('/', 1)
            .rtrim('.') AS canonical_domain,
        count(DISTINCT company_id) AS companies,
        count(DISTINCT contactid) AS contacts
    FROM (
        SELECT primary_domain AS spelling, company_id FROM company
        UNION ALL BY NAME
        SELECT domain AS spelling, contactid FROM contact
    )
    GROUP BY spelling
)
FROM spelled
WHERE canonical_domain <> ''
QUALIFY count(*) OVER (PARTITION BY canonical_domain) > 1
