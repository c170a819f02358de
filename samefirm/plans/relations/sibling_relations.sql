-- The siblings' own edges, per domain and country.
SELECT DISTINCT primary_domain, company_country, COLUMNS('^relationship.*') AS 'child_\0'
FROM ${border_pairs} JOIN company_relation ON company_id = sibling_id
