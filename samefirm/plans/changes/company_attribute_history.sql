-- The periods in which a company's attributes stayed the same.
WITH run_start AS (
    FROM ${edit_states}
    QUALIFY state IS DISTINCT FROM
        lag(state) OVER (PARTITION BY company_id ORDER BY changed_at, update_id)
)
SELECT
    update_id,
    company_id,
    changed_at AS valid_from,
    lead(changed_at) OVER (PARTITION BY company_id ORDER BY changed_at, update_id) AS valid_to,
    state.*
FROM run_start
QUALIFY state IS NOT NULL
