-- The code table after taking the undisputed lists.
WITH corrected AS (
    SELECT company_id, any_value(new_naics) AS new_list
    FROM ${naics_qa}
    GROUP BY company_id
    HAVING count(DISTINCT new_naics) = 1
)
SELECT *, false AS replaced FROM company_naics ANTI JOIN corrected USING (company_id)
UNION ALL
SELECT DISTINCT company_id, code, true
FROM corrected, unnest(string_split(new_list, '|')) AS piece(code)
WHERE code <> ''
