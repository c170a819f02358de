-- The sorted distinct codes of each company with code rows, with and without the blank code.
SELECT company_id, with_blank, [code FOR code IN with_blank IF code <> ''] AS codes
FROM (
    SELECT company_id, list_sort(list_distinct(list(naics))) AS with_blank
    FROM company_naics
    GROUP BY company_id
)
