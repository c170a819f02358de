-- Each master company with the live companies of its domain in other countries.
SELECT DISTINCT
    primary_domain,
    live.company_country,
    master.company_id AS master_id,
    live.company_id AS sibling_id
FROM ${master_all} AS master JOIN ${live_company} AS live USING (primary_domain)
WHERE live.company_country <> master.company_country
