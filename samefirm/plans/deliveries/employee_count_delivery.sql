-- The delivery of employee counts, one row per correction.
FROM (
    SELECT primary_domain, company_country, primary_name, company_status, new_employee_count
    FROM ${employee_count_qa}
) AS delivery(domain, countryCode, name, status, employee_count)
