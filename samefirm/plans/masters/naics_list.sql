-- The code list of each master company that has code rows.
SELECT DISTINCT primary_domain, company_status, company_id, naics
FROM ${master_with_naics}
WHERE naics IS NOT NULL
