-- The delivery of industry codes.
FROM (
    SELECT DISTINCT primary_domain, company_country, primary_name, company_status, new_naics
    FROM ${naics_qa}
) AS delivery(domain, countryCode, name, status, naics)
