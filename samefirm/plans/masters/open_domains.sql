-- Under the enclosing `policy`: the kinds of live rows of each domain left to Rules 2 and 3.
WITH kinds AS (
    SELECT
        primary_domain,
        any_value(ignore_null_domains) AS ignore_null_domains,
        list(
            CASE
                WHEN company_country IS NULL THEN 'nowhere '
                WHEN company_country = home_country THEN 'home '
                ELSE 'foreign '
            END || company_status
        ) AS kinds
    FROM ${live_company}, policy
    GROUP BY primary_domain
)
SELECT primary_domain, kinds
FROM kinds
WHERE primary_domain IS NOT NULL
    AND NOT list_contains(kinds, 'home whitelist')
    AND NOT EXISTS (
        FROM kinds AS nameless
        WHERE nameless.primary_domain IS NULL
            AND list_contains(nameless.kinds, 'home whitelist')
            AND NOT nameless.ignore_null_domains
    )
