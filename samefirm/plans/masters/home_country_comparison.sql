-- The rules tried on every domain with every country as home.
WITH live AS ${live_company},
trial AS (
    SELECT
        home_country,
        primary_domain,
        count(*) FILTER (company_country = home_country) AS home,
        count(*) FILTER (company_country <> home_country) AS away,
        count(*) FILTER (company_country = home_country AND listed) AS home_listed,
        count(*) FILTER (company_country <> home_country AND listed) AS away_listed,
        bool_or(listed) AS any_listed
    FROM
        (SELECT *, company_status = 'whitelist' AS listed FROM live),
        (SELECT DISTINCT company_country AS home_country FROM live WHERE home_country IS NOT NULL)
    GROUP BY home_country, primary_domain
),
ruled AS (
    SELECT
        *,
        CASE
            WHEN primary_domain IS NULL THEN NULL
            WHEN home_listed > 0 THEN 1
            WHEN home > 0 AND away > 0 AND away_listed = 0 THEN 2
            WHEN home = 0 AND any_listed THEN 3
            ELSE 0
        END AS rule
    FROM trial
)
SELECT
    home_country,
    count(*) FILTER (rule = 1) AS rule1_domains,
    count(*) FILTER (rule = 2) AS rule2_domains,
    count(*) FILTER (rule = 3) AS rule3_domains,
    count(*) FILTER (rule = 0) AS uncovered_domains,
    CAST(sum(if(rule IS NULL, home_listed, 0)) AS BIGINT) AS blocking_rows,
    if(blocking_rows = 0, count(*) FILTER (rule > 0), rule1_domains) AS covered_domains
FROM ruled
GROUP BY home_country
