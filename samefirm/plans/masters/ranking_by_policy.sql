-- Under the enclosing `policy`, the companies of the enclosing `candidate` with counts and rank.
WITH by_contacts AS (
    SELECT
        company_id,
        primary_domain,
        count(DISTINCT contactid) AS hvc,
        count(DISTINCT contactid) FILTER (senior) AS hvc_mgr_plus
    FROM candidate
    LEFT JOIN ${contacts_by_policy} ON domain = primary_domain AND country = company_country
    GROUP BY company_id, primary_domain
),
by_persons AS (
    SELECT
        company_id,
        count(DISTINCT person_id) AS mvc,
        count(DISTINCT person_id) FILTER (list_contains(senior_levels, title_level)) AS mvc_mgr_plus
    FROM (SELECT DISTINCT company_id FROM candidate)
    LEFT JOIN (FROM person_position, policy WHERE person_source = trusted_source) USING (company_id)
    GROUP BY company_id
)
SELECT
    company_id, primary_domain, hvc, mvc, hvc_mgr_plus, mvc_mgr_plus,
    CAST(rank() OVER strongest_first AS INTEGER) AS rn
FROM by_contacts JOIN by_persons USING (company_id)
WINDOW strongest_first AS (
    PARTITION BY primary_domain ORDER BY (hvc, hvc_mgr_plus, mvc_mgr_plus, mvc, -company_id) DESC
)
