-- The master table with Britain as the home country.
WITH policy AS (
    SELECT
        'GB' AS home_country,
        'GB' AS default_contact_country,
        ['brd', 'chf', 'vp'] AS senior_levels,
        'crawl' AS trusted_source,
        true AS ignore_null_domains
)
FROM ${masters_by_policy}
