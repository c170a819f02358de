-- The distinct valid contacts per domain and country.
SELECT
    domain,
    country,
    count(DISTINCT contactid) AS contacts,
    count(DISTINCT contactid) FILTER (senior) AS senior_contacts
FROM ${valid_contacts}
WHERE domain IS NOT NULL
GROUP BY domain, country
