-- The connected groups of domains under ownership.
WITH RECURSIVE ownership AS (
    FROM ${relation_claims} WHERE relationship IN ('parent', 'subsidiary')
),
link(here, there) AS (
    SELECT domain, related_domain FROM ownership UNION SELECT related_domain, domain FROM ownership
),
-- Only a domain that is smaller than all its neighbours can be the smallest of its family.
reach(origin, domain) AS (
    SELECT here, here FROM link GROUP BY here HAVING here < min(there)
    UNION
    SELECT origin, there FROM reach JOIN link ON here = domain WHERE origin < there
)
SELECT
    domain,
    min(origin) AS family_domain,
    count(*) OVER (PARTITION BY min(origin)) AS family_size
FROM reach
GROUP BY domain
