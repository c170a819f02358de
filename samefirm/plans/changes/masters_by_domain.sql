-- Each domain's master companies and strongest rule.
SELECT
    primary_domain,
    array_to_string(list_sort(list(DISTINCT company_id)), '|') AS masters,
    min(rule_name) AS rule
FROM ${master_all}
WHERE primary_domain IS NOT NULL
GROUP BY primary_domain
