-- The company table after taking the undisputed values.
WITH agreed AS (
    SELECT attribute, (domain, countryCode, name, status) AS address, any_value(value) AS value
    FROM ${delivered_values}
    GROUP BY ALL
    HAVING count(*) = 1
),
offered AS (
    SELECT address, map_from_entries(list((attribute, value))) AS taken FROM agreed GROUP BY address
),
merged AS (
    SELECT
        *,
        coalesce(CAST(taken['employee_count'] AS BIGINT), employee_count) AS new_employee_count,
        coalesce(CAST(taken['revenue'] AS BIGINT), revenue_units) AS revenue,
        coalesce(taken['logo'], logo_url) AS new_logo_url
    FROM ${company_with_revenue}
    LEFT JOIN offered ON address
        IS NOT DISTINCT FROM (primary_domain, company_country, primary_name, company_status)
)
SELECT
    company_id, primary_domain, primary_name, company_country, company_status,
    new_employee_count AS employee_count, actual_revenue, new_logo_url AS logo_url,
    location_id, country_code, digits, revenue,
    (new_employee_count, revenue, new_logo_url)
        IS DISTINCT FROM (merged.employee_count, revenue_units, merged.logo_url) AS changed
FROM merged
