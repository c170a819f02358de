-- The repeats, missing links and orphans of each source table.
WITH domains AS (SELECT primary_domain FROM company), ids AS (SELECT company_id FROM company)
SELECT 'company' AS table_name, * FROM (
    WITH linked AS (SELECT *, primary_domain AS link, true AS known FROM company)
    FROM ${link_counts}
)
UNION ALL
SELECT 'contact', * FROM (
    WITH linked AS (SELECT *, domain AS link, link IN (FROM domains) AS known FROM contact)
    FROM ${link_counts}
)
UNION ALL
SELECT 'person_position', * FROM (
    WITH linked AS (SELECT *, company_id AS link, link IN (FROM ids) AS known FROM person_position)
    FROM ${link_counts}
)
UNION ALL
SELECT 'company_naics', * FROM (
    WITH linked AS (SELECT *, company_id AS link, link IN (FROM ids) AS known FROM company_naics)
    FROM ${link_counts}
)
UNION ALL
SELECT 'company_relation', * FROM (
    WITH linked AS (SELECT *, company_id AS link, link IN (FROM ids) AS known FROM company_relation)
    FROM ${link_counts}
)
