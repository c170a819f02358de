-- The leading master company of each domain.
WITH claim AS (
    SELECT DISTINCT
        primary_domain, company_id, rule_name, coalesce(hvc, 0) AS hvc, coalesce(mvc, 0) AS mvc
    FROM ${master_all} LEFT JOIN ${contact_lookup} USING (company_id)
    WHERE primary_domain IS NOT NULL
)
SELECT *, count(DISTINCT company_id) OVER (PARTITION BY primary_domain) - 1 AS rival_companies
FROM claim
QUALIFY 1 = row_number() OVER (
    PARTITION BY primary_domain ORDER BY rule_name, hvc DESC, mvc DESC, company_id
)
