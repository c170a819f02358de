-- The markets with valid contacts and no live company.
SELECT
    *,
    CASE
        WHEN EXISTS (FROM company WHERE primary_domain = domain AND company_country = country)
            THEN 'not_live'
        WHEN EXISTS (FROM company WHERE primary_domain = domain) THEN 'new_country'
        ELSE 'unknown_domain'
    END AS reason
FROM ${market_contacts}
ANTI JOIN ${live_company} ON primary_domain = domain AND company_country = country
WHERE domain <> ''
