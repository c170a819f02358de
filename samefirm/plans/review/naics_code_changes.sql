-- The codes that each industry-code correction adds and removes.
WITH code_set AS ${company_codes},
compared AS (
    SELECT DISTINCT
        pair.company_id,
        master_company_id,
        coalesce(sibling.codes, []) AS held,
        master.codes AS offered
    FROM ${code_corrections} AS pair
    JOIN code_set AS master ON master.company_id = master_company_id
    LEFT JOIN code_set AS sibling ON sibling.company_id = pair.company_id
),
difference AS (
    SELECT
        *,
        [code FOR code IN offered IF NOT list_contains(held, code)] AS added,
        [code FOR code IN held IF NOT list_contains(offered, code)] AS removed
    FROM compared
)
SELECT
    company_id,
    master_company_id,
    coalesce(array_to_string(added, '|'), '') AS added_codes,
    coalesce(array_to_string(removed, '|'), '') AS removed_codes,
    CASE
        WHEN added = [] AND removed = [] THEN 'spurious'
        WHEN held = [] THEN 'fill'
        WHEN removed = [] THEN 'extend'
        WHEN added = [] THEN 'shrink'
        WHEN removed <> held THEN 'overlap'
        ELSE 'replace'
    END AS kind
FROM difference
