-- The markets that get several values of one attribute.
SELECT
    attribute,
    primary_domain AS domain,
    company_country AS countryCode,
    count(DISTINCT new_value) AS value_count,
    list_sort(list(DISTINCT new_value)) AS delivered_values
FROM ${all_corrections}
GROUP BY attribute, primary_domain, company_country
HAVING value_count > 1
