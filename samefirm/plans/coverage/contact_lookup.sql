-- The contacts and persons of the company behind each footprint entry.
WITH entry AS ${sibling_footprint}, in_use AS ${valid_contacts}
SELECT
    company_id,
    (
        SELECT count(DISTINCT contactid)
        FROM in_use JOIN entry ON domain = entry.primary_domain AND country = entry.company_country
        WHERE entry.company_id = listed.company_id
    ) AS hvc,
    (
        SELECT count(DISTINCT person_id)
        FROM person_position JOIN ${default_policy} ON person_source = trusted_source
        WHERE person_position.company_id = listed.company_id
    ) AS mvc
FROM entry AS listed
