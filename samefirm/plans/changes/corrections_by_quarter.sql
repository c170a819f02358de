-- The delivered values of either quarter, and in which they occur.
WITH now AS ${delivered_values},
was AS (WITH company AS (FROM company_prior) FROM ${delivered_values})
SELECT *, 'new' AS state FROM (FROM now EXCEPT FROM was)
UNION ALL
SELECT *, 'dropped' FROM (FROM was EXCEPT FROM now)
UNION ALL
SELECT *, 'repeated' FROM (FROM was INTERSECT FROM now)
