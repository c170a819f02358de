-- The relation table with the lacking edges inserted.
WITH concerned AS (
    SELECT
        delivery.*,
        live.company_id,
        EXISTS (
            FROM company_relation AS own
            WHERE own.company_id = live.company_id
                AND own.relationship_country = delivery.relationship_country
                AND own.relationship IS NOT DISTINCT FROM delivery.relationship
                AND own.relationship_company_domain
                    IS NOT DISTINCT FROM delivery.relationship_company_domain
        ) AS has_edge
    FROM ${relationship_delivery} AS delivery
    JOIN ${live_company} AS live ON primary_domain = domain AND company_country = countryCode
)
SELECT *, false AS inserted FROM company_relation
UNION ALL
SELECT DISTINCT
    min(company_id), relationship_company_domain, relationship, relationship_country, true
FROM concerned
GROUP BY domain, countryCode, relationship_company_domain, relationship, relationship_country
HAVING NOT bool_or(has_edge)
