-- The distinct rows of the employee-count, revenue and logo deliveries, with the value as text.
FROM (
    SELECT DISTINCT
        attribute, primary_domain, company_country, primary_name, company_status, new_value
    FROM ${value_corrections}
) AS delivery(attribute, domain, countryCode, name, status, value)
