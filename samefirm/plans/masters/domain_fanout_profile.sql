-- The rows, and the pairs of rows, on each domain that has a master.
WITH master AS ${master_all}, live AS ${live_company}
SELECT
    primary_domain,
    count(*) AS master_rows,
    count(DISTINCT company_id) AS master_companies,
    (SELECT count(*) FROM live WHERE live.primary_domain = governed.primary_domain) AS live_rows,
    (
        SELECT count(*)
        FROM master JOIN live USING (primary_domain)
        WHERE master.primary_domain = governed.primary_domain
            AND master.company_id <> live.company_id
            AND master.company_country <> live.company_country
    ) AS pair_rows,
    (SELECT count(*) FROM contact WHERE domain = governed.primary_domain) AS contact_rows
FROM master AS governed
WHERE primary_domain IS NOT NULL
GROUP BY primary_domain
