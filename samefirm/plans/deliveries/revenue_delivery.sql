-- The delivery of revenues.
FROM (
    SELECT DISTINCT primary_domain, company_country, primary_name, company_status, new_revenue
    FROM ${revenue_qa}
) AS delivery(domain, countryCode, name, status, revenue)
