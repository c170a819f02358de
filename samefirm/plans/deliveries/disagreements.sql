-- The pairs of an enclosing `offer` and `holding` that call for a correction, with its people.
SELECT DISTINCT
    attribute,
    holding.company_id,
    primary_domain,
    holding.company_country,
    holding.value AS old_value,
    holding.company_status,
    holding.primary_name,
    offer.company_id AS master_company_id,
    primary_domain AS master_primary_domain,
    offer.company_country AS master_company_country,
    offer.value AS new_value,
    offer.company_status AS master_company_status,
    hvc AS hv_count,
    mvc AS mv_count,
    hvc + mvc AS total_count,
    rule_name
FROM holding
JOIN ${contact_lookup} USING (company_id)
JOIN offer USING (primary_domain, attribute)
WHERE holding.compared IS DISTINCT FROM offer.compared
    AND holding.company_id <> offer.company_id
    AND holding.company_country <> offer.company_country
