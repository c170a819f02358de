-- The markets that lack an expected edge.
FROM (SELECT domain, countryCode, count(*) AS expected_edges FROM ${expected_edges} GROUP BY ALL)
NATURAL JOIN (
    SELECT domain, countryCode, count(*) AS missing_edges
    FROM ${relation_two_sided_diff}
    WHERE side = 'master_only' AND countryCode <> ''
    GROUP BY ALL
)
