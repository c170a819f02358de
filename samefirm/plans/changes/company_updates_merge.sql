-- The company table after the last edits.
FROM company ANTI JOIN company_update USING (company_id)
UNION ALL BY NAME
SELECT * EXCLUDE (update_id, op, changed_at, received_at)
FROM ${last_updates}
LEFT JOIN (SELECT company_id, location_id, country_code, digits FROM company) USING (company_id)
WHERE op <> 'delete'
