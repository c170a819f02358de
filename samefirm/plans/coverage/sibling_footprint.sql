-- The markets of live companies on domains that have a master.
SELECT DISTINCT company_id, primary_domain, company_country
FROM ${live_company} SEMI JOIN ${master_all} USING (primary_domain)
