-- The master table with each company's list of industry codes.
WITH lists AS (
    SELECT company_id, coalesce(array_to_string(with_blank, '|'), '') AS naics FROM ${company_codes}
)
FROM ${master_all} LEFT JOIN lists USING (company_id)
