-- The companies to correct per domain, before and after the merge.
WITH corrected AS (SELECT * EXCLUDE (revenue, changed) FROM ${company_corrections_merge})
SELECT
    attribute,
    primary_domain,
    count(DISTINCT company_id) FILTER (NOT merged) AS companies_before,
    count(DISTINCT company_id) FILTER (merged) AS companies_after
FROM (
    SELECT *, false AS merged FROM ${value_corrections}
    UNION ALL
    SELECT *, true FROM (WITH company AS (FROM corrected) FROM ${value_corrections})
)
WHERE attribute IN ('employee_count', 'logo')
GROUP BY attribute, primary_domain
