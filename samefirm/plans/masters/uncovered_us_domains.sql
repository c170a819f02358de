-- The domains with an active home row that neither Rule 1 nor Rule 2 covers.
WITH policy AS ${default_policy}
SELECT primary_domain
FROM ${open_domains} ANTI JOIN ${rule2_domains_by_policy} USING (primary_domain)
WHERE list_contains(kinds, 'home active')
