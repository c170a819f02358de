-- The corrections of industry codes.
WITH offer AS (
    SELECT *, 'naics' AS attribute, naics AS value, naics AS compared
    FROM ${master_with_naics}
    WHERE naics <> ''
),
holding AS (
    SELECT
        *,
        'naics' AS attribute,
        coalesce(array_to_string(codes, '|'), '') AS value,
        value AS compared
    FROM ${live_company} LEFT JOIN ${company_codes} USING (company_id)
)
FROM ${disagreements}
