-- The five deliveries in one table.
WITH delivered(attribute, domain, countryCode, name, status, value) AS (
    SELECT attribute, primary_domain, company_country, primary_name, company_status, new_value
    FROM ${all_corrections}
)
FROM delivered WHERE attribute = 'employee_count'
UNION ALL BY NAME
SELECT DISTINCT * FROM delivered WHERE attribute <> 'employee_count'
UNION ALL BY NAME
SELECT 'relationship' AS attribute, * FROM ${relationship_delivery}
