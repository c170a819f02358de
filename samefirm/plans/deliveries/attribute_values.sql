-- The enclosing `records` once per attribute: its `value` as text, whether that is `usable`, and
-- the text by which it is `compared`.
SELECT
    *,
    unnest([
        {
            attribute: 'employee_count',
            value: CAST(employee_count AS VARCHAR),
            compared: CAST(employee_count AS VARCHAR),
            usable: employee_count <> 0
        },
        {
            attribute: 'revenue',
            value: CAST(revenue_units AS VARCHAR),
            compared: CAST(revenue_millions AS VARCHAR),
            usable: revenue_state = 'known'
        },
        {
            attribute: 'logo',
            value: logo_url,
            compared: logo_url,
            usable: logo_url <> '' AND NOT contains(lower(logo_url), 'static')
        }
    ], recursive := true)
FROM ${with_revenue}
