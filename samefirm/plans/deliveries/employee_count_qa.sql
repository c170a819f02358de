-- The review table for employee counts.
SELECT * RENAME (old_value AS old_employee_count, new_value AS new_employee_count)
FROM (SELECT * EXCLUDE (attribute) FROM ${number_corrections} WHERE attribute = 'employee_count')
