-- The masters' edges, recorded for each other country of their domain.
SELECT DISTINCT primary_domain, company_country, COLUMNS('^relationship.*') AS 'master_\0'
FROM (
    SELECT * REPLACE (company_country AS relationship_country)
    FROM ${border_pairs} JOIN company_relation ON company_id = master_id
)
