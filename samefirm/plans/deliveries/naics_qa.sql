-- The review table for industry codes.
SELECT * EXCLUDE (attribute) RENAME (old_value AS old_naics, new_value AS new_naics)
FROM ${code_corrections}
