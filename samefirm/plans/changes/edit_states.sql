-- Each edit once, with the attributes that it leaves; the `state` is null after a deletion.
SELECT DISTINCT
    update_id,
    company_id,
    changed_at,
    if(
        op = 'delete',
        NULL,
        struct_pack(
            primary_domain, primary_name, company_country, company_status,
            employee_count, actual_revenue, logo_url
        )
    ) AS state
FROM company_update
