-- Under the enclosing `policy`, the domains that Rule 2 covers.
SELECT primary_domain
FROM ${open_domains}
WHERE list_has_all(kinds, ['home active', 'foreign active'])
    AND NOT list_contains(kinds, 'foreign whitelist')
