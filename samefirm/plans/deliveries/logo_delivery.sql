-- The delivery of logos.
FROM (
    SELECT DISTINCT primary_domain, company_country, primary_name, company_status, new_logo_url
    FROM ${logo_qa}
) AS delivery(domain, countryCode, name, status, logo)
