-- The contacts of each footprint company that has any.
SELECT DISTINCT company_id, hvc FROM ${contact_lookup} WHERE hvc > 0
