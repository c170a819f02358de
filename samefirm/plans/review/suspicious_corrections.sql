-- The corrections that change a positive number at least tenfold.
SELECT DISTINCT
    attribute, company_id, primary_domain, master_company_id, old_value, new_value,
    new_value / old_value AS ratio
FROM ${number_corrections}
WHERE old_value > 0 AND new_value > 0
    AND greatest(old_value, new_value) // 10 >= least(old_value, new_value)
