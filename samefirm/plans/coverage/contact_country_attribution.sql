-- The valid contacts by country and by where that country came from.
SELECT
    country,
    CASE
        WHEN primary_country IS NOT NULL THEN 'primary'
        WHEN personal_country IS NOT NULL THEN 'personal'
        ELSE 'default'
    END AS origin,
    count(DISTINCT contactid) AS contacts,
    count(DISTINCT contactid) FILTER (primary_domain IS NOT NULL) AS matched_contacts,
    matched_contacts / contacts AS matched_share
FROM ${valid_contacts}
LEFT JOIN (SELECT DISTINCT primary_domain, company_country FROM ${live_company})
    ON primary_domain = domain AND company_country = country
GROUP BY country, origin
