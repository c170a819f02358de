-- All master rows of the domains whose masters differ in more than their location.
FROM ${master_all}
WHERE primary_domain IS NOT NULL
QUALIFY 1 < count(DISTINCT (
    company_id, primary_name, company_country, company_status,
    employee_count, actual_revenue, logo_url, rule_name
)) OVER (PARTITION BY primary_domain)
