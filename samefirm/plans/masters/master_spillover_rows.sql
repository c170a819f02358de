-- The Rule 3 masters that are not the rows their company won with.
SELECT DISTINCT
    company_id, primary_domain, company_country, company_status,
    CASE
        WHEN primary_domain IS NULL THEN 'no_domain'
        WHEN rn IS DISTINCT FROM 1 THEN 'other_domain'
        WHEN company_status IS DISTINCT FROM 'whitelist' THEN 'other_status'
    END AS reason
FROM ${master_rule3} LEFT JOIN ${rule3_ranked} USING (company_id, primary_domain)
WHERE reason IS NOT NULL
