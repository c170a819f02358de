-- The usable logos of three or more domains.
WITH records AS (FROM company)
SELECT
    logo_url,
    count(DISTINCT primary_domain) AS domains,
    count(DISTINCT company_id) AS companies,
    (SELECT count(*) FROM ${logo_delivery} WHERE logo = holder.logo_url) AS delivered_rows
FROM ${attribute_values} AS holder
WHERE attribute = 'logo' AND usable
GROUP BY logo_url
HAVING domains >= 3
