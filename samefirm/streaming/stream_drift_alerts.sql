-- The alerts once all edits have arrived.
WITH offer AS (WITH records AS ${master_all} FROM ${attribute_values} WHERE usable),
edit AS (
    WITH records AS (FROM company_update)
    FROM ${attribute_values}
    WHERE op <> 'delete' AND company_status IN ('whitelist', 'active')
)
SELECT DISTINCT
    update_id, attribute, offer.value AS master_value,
    edit.company_id, primary_domain, edit.company_country, changed_at
FROM edit JOIN offer USING (primary_domain, attribute)
WHERE edit.compared IS DISTINCT FROM offer.compared
    AND edit.company_id <> offer.company_id
    AND edit.company_country <> offer.company_country
