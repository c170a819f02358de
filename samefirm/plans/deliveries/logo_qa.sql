-- The review table for logos.
SELECT * EXCLUDE (attribute) RENAME (old_value AS old_logo_url, new_value AS new_logo_url)
FROM ${value_corrections}
WHERE attribute = 'logo'
