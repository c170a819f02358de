-- Each domain's rule, or why it has none.
WITH tally AS (
    SELECT
        primary_domain,
        count(*) FILTER (company_status = 'whitelist' AND company_country = 'US') AS home_listed,
        count(*) FILTER (company_status = 'whitelist' AND company_country <> 'US') AS away_listed,
        count(*) FILTER (company_status = 'whitelist') AS listed,
        count(*) FILTER (company_status = 'active' AND company_country = 'US') AS home_active,
        count(*) FILTER (company_status = 'active' AND company_country <> 'US') AS away_active,
        count(DISTINCT company_id) FILTER (live) AS live_companies,
        count(DISTINCT company_country) FILTER (live) AS live_countries
    FROM (SELECT *, company_status IN ('whitelist', 'active') AS live FROM company)
    WHERE primary_domain IS NOT NULL
    GROUP BY primary_domain
)
SELECT
    primary_domain,
    CASE
        WHEN home_listed > 0 THEN 'rule_1'
        WHEN home_active > 0 AND away_listed > 0 THEN 'blocked_by_foreign_whitelist'
        WHEN home_active > 0 AND away_active > 0 THEN 'rule_2'
        WHEN home_active > 0 THEN 'us_only'
        WHEN listed > 0 THEN 'rule_3'
        WHEN live_companies > 0 THEN 'no_whitelist'
        ELSE 'no_live_rows'
    END AS outcome,
    live_companies,
    live_countries
FROM tally
