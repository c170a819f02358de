-- The edges that only one side has. An edge with a null is never shared.
WITH expected AS ${expected_edges},
present AS ${present_edges},
shared AS (FROM expected NATURAL JOIN present)
SELECT *, 'master_only' AS side FROM (FROM expected EXCEPT FROM shared)
UNION ALL
SELECT *, 'sibling_only' AS side FROM (FROM present EXCEPT FROM shared)
