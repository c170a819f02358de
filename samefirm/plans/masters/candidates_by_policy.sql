-- Under the enclosing `policy`, the company rows that compete under Rule 3.
SELECT company.*
FROM company JOIN ${open_domains} USING (primary_domain)
WHERE company_status = 'whitelist' AND NOT list_contains(kinds, 'home active')
