-- The first 1,000 master rows of domains with several distinct masters.
FROM ${duplicated_master_rows}
ORDER BY primary_domain, COLUMNS(*) NULLS FIRST
LIMIT 1000
