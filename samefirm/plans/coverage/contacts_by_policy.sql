-- Under the enclosing `policy`: the contact rows in use, each with its one country.
SELECT
    contact.*,
    coalesce(primary_country, personal_country, default_contact_country) AS country,
    list_contains(senior_levels, lvl) AS senior
FROM contact, policy
WHERE is_suspended = '0' AND is_deleted = '0'
