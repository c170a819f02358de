-- The domains with at least a thousandth of the contact rows.
SELECT domain, count(*) AS estimated_rows, CAST(sum(count(*)) OVER () AS BIGINT) AS total_rows
FROM contact
WHERE domain IS NOT NULL
GROUP BY domain
QUALIFY estimated_rows * 1000 >= total_rows
