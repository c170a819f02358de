-- The defective company rows, with their defects.
SELECT
    * EXCLUDE (revenue_state, revenue_millions, revenue_units),
    concat_ws(
        '|',
        if(
            primary_domain IS NULL AND company_country = 'US' AND company_status = 'whitelist',
            'blocks_rules',
            NULL
        ),
        if(primary_domain SIMILAR TO '[a-z0-9-]+(\.[a-z0-9-]+)+', NULL, 'bad_domain'),
        if(company_country SIMILAR TO '[A-Z][A-Z]', NULL, 'bad_country'),
        if(company_status SIMILAR TO '[a-z]+', NULL, 'bad_status'),
        if(trim(primary_name, ' ') <> '', NULL, 'bad_name'),
        if(employee_count < 0, 'bad_employees', NULL),
        if(revenue_state IN ('malformed', 'too_large'), 'bad_revenue', NULL)
    ) AS reasons
FROM ${company_with_revenue}
WHERE reasons <> ''
