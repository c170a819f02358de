-- Each owned domain's parent and top owner.
WITH RECURSIVE owner AS (
    SELECT domain, related_domain AS parent_domain
    FROM ${relation_claims}
    WHERE relationship = 'parent'
    GROUP BY domain, related_domain
    QUALIFY 1 = row_number() OVER (PARTITION BY domain ORDER BY count(*) DESC, related_domain)
),
-- Walking down from the top owners never enters a ring.
descent(domain, ultimate_parent, depth) AS (
    SELECT domain, parent_domain, 1 FROM owner WHERE parent_domain NOT IN (SELECT domain FROM owner)
    UNION ALL
    SELECT owner.domain, ultimate_parent, depth + 1
    FROM descent JOIN owner ON owner.parent_domain = descent.domain
)
SELECT *, ultimate_parent IS NULL AS reaches_ring
FROM owner LEFT JOIN descent USING (domain)
