-- The companies that differ between the two quarters.
WITH fact AS (
    SELECT
        company_id,
        is_current,
        unnest(range(7)) AS place,
        unnest([
            'primary_domain', 'primary_name', 'company_country', 'company_status',
            'employee_count', 'actual_revenue', 'logo_url'
        ]) AS attribute,
        unnest([
            primary_domain, primary_name, company_country, company_status,
            CAST(employee_count AS VARCHAR), actual_revenue, logo_url
        ]) AS value
    FROM (SELECT *, true AS is_current FROM company UNION ALL SELECT *, false FROM company_prior)
),
value_set AS (
    SELECT
        company_id,
        place,
        attribute,
        list_sort(list(DISTINCT value) FILTER (NOT is_current)) AS was,
        list_sort(list(DISTINCT value) FILTER (is_current)) AS now
    FROM fact
    GROUP BY company_id, place, attribute
)
SELECT
    company_id,
    CASE WHEN was IS NULL THEN 'added' WHEN now IS NULL THEN 'removed' ELSE 'edited' END AS change,
    string_agg(attribute, '|' ORDER BY place)
        FILTER (was IS NOT NULL AND now IS NOT NULL) AS changed_columns
FROM value_set
WHERE was IS DISTINCT FROM now
GROUP BY company_id, change
