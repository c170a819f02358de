-- Every company row once for each rule that it satisfies under the enclosing `policy`.
WITH home_row AS (FROM ${live_company}, policy WHERE company_country = home_country),
rule2_domain AS ${rule2_domains_by_policy},
candidate AS (
    SELECT named.* FROM ${candidates_by_policy} AS named, policy
    WHERE ignore_null_domains
        OR EXISTS (FROM home_row WHERE company_status = 'whitelist')
        OR EXISTS (FROM rule2_domain)
        OR NOT EXISTS (FROM home_row WHERE primary_domain IS NULL)
    UNION ALL
    SELECT company.* FROM company, policy
    WHERE primary_domain IS NULL AND company_status = 'whitelist'
        AND NOT ignore_null_domains AND NOT EXISTS (FROM home_row)
)
SELECT company.*, rule_name
FROM company, policy, (VALUES ('Rule - 1'), ('Rule - 2'), ('Rule - 3')) AS rules(rule_name)
WHERE CASE rule_name
    WHEN 'Rule - 1' THEN company_country = home_country AND company_status = 'whitelist'
    WHEN 'Rule - 2' THEN company_country = home_country AND company_status = 'active'
        AND primary_domain IN (FROM rule2_domain)
    ELSE company_id IN (SELECT company_id FROM ${ranking_by_policy} WHERE rn = 1)
END
