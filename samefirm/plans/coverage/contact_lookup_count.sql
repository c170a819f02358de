-- The size of the contact lookup.
SELECT count(*) AS n FROM ${contact_lookup}
