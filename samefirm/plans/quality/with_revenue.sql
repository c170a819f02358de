-- The enclosing `records` with their revenue text read as a number.
SELECT
    * EXCLUDE (number),
    CASE
        WHEN coalesce(trim(actual_revenue, ' '), '') = '' THEN 'missing'
        WHEN number IS NULL THEN 'malformed'
        WHEN number = 0 THEN 'zero'
        WHEN abs(number) >= 9e12 THEN 'too_large'
        ELSE 'known'
    END AS revenue_state,
    if(revenue_state = 'known', number, NULL) AS revenue_millions,
    CAST(round(revenue_millions * 1e6) AS BIGINT) AS revenue_units
FROM (
    SELECT
        *,
        if(
            regexp_full_match(actual_revenue, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *'),
            coalesce(TRY_CAST(trim(actual_revenue, ' ') AS DOUBLE), 'infinity'),
            NULL
        ) AS number
    FROM records
)
