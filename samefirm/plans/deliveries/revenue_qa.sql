-- The review table for revenues.
SELECT * RENAME (old_value AS old_revenue, new_value AS new_revenue)
FROM (SELECT * EXCLUDE (attribute) FROM ${number_corrections} WHERE attribute = 'revenue')
