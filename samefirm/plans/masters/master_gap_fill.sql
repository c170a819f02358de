-- The most common usable value where no master of the domain has one.
WITH master AS ${master_all},
offered AS (WITH records AS (FROM master) FROM ${attribute_values} WHERE usable),
vote AS (
    WITH records AS ${live_company}
    SELECT primary_domain, attribute, value, count(DISTINCT company_id) AS companies
    FROM ${attribute_values}
    SEMI JOIN master USING (primary_domain)
    ANTI JOIN offered USING (primary_domain, attribute)
    WHERE usable
    GROUP BY ALL
)
SELECT *, count(*) OVER (PARTITION BY primary_domain, attribute) AS candidate_values
FROM vote
QUALIFY 1 = row_number() OVER (
    PARTITION BY primary_domain, attribute ORDER BY companies DESC, value
)
