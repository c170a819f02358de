-- The corrections of employee counts and revenues, with values as numbers.
SELECT * REPLACE (
    TRY_CAST(old_value AS BIGINT) AS old_value, TRY_CAST(new_value AS BIGINT) AS new_value
)
FROM ${value_corrections}
WHERE attribute IN ('employee_count', 'revenue')
