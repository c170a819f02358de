-- The relations that the other domain does not state in return.
WITH edge AS (
    SELECT DISTINCT domain, related_domain, relationship, expected_relationship
    FROM ${relation_claims}
    NATURAL JOIN (
        VALUES ('parent', 'subsidiary'), ('subsidiary', 'parent'), ('affiliate', 'affiliate')
    ) AS counterpart(relationship, expected_relationship)
)
SELECT *, EXISTS (FROM ${live_company} WHERE primary_domain = related_domain) AS related_is_live
FROM edge
WHERE NOT EXISTS (
    FROM edge AS back
    WHERE back.domain = edge.related_domain
        AND back.related_domain = edge.domain
        AND back.relationship = edge.expected_relationship
)
