-- The domains whose masters differ between the two quarters.
SELECT
    primary_domain,
    CASE
        WHEN was.masters IS NULL THEN 'gained'
        WHEN now.masters IS NULL THEN 'lost'
        WHEN was.masters <> now.masters THEN 'replaced'
        WHEN was.rule <> now.rule THEN 'rule_changed'
    END AS change,
    was.masters AS prior_masters,
    now.masters AS current_masters,
    was.rule AS prior_rule,
    now.rule AS current_rule
FROM (WITH company AS (FROM company_prior) FROM ${masters_by_domain}) AS was
FULL JOIN ${masters_by_domain} AS now USING (primary_domain)
WHERE change IS NOT NULL
