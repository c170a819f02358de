-- The persons of each footprint company that has any.
SELECT DISTINCT company_id, mvc FROM ${contact_lookup} WHERE mvc > 0
