-- Which live company of which domain names another domain, and as what.
SELECT DISTINCT
    company_id,
    primary_domain AS domain,
    relationship_company_domain AS related_domain,
    relationship
FROM ${live_company} JOIN company_relation USING (company_id)
WHERE domain <> '' AND related_domain <> '' AND domain <> related_domain
