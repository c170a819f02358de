-- The distinct values of each attribute per multinational domain.
WITH records AS (
    FROM ${live_company} LEFT JOIN ${company_codes} USING (company_id)
    WHERE primary_domain IS NOT NULL AND company_country IS NOT NULL
)
SELECT
    primary_domain,
    count(DISTINCT company_country) AS countries,
    count(DISTINCT value) FILTER (usable AND attribute = 'employee_count') AS employee_values,
    count(DISTINCT value) FILTER (usable AND attribute = 'revenue') AS revenue_values,
    count(DISTINCT value) FILTER (usable AND attribute = 'logo') AS logo_values,
    count(DISTINCT codes) FILTER (codes <> []) AS naics_values,
    greatest(employee_values, revenue_values, logo_values, naics_values) <= 1 AS consistent
FROM ${attribute_values}
GROUP BY primary_domain
HAVING countries > 1
