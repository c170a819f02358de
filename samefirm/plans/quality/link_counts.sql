-- One row on the enclosing `linked`, whose rows have a `link` that is `known` or not.
SELECT
    count(*) AS row_count,
    count(*) - count(DISTINCT linked) AS repeated_rows,
    count(*) - count(link) AS null_link_rows,
    count(DISTINCT link) AS distinct_links,
    count(link) FILTER (known IS NOT TRUE) AS orphan_rows,
    (
        SELECT coalesce(max(n), 0) FROM (SELECT count(link) AS n FROM linked GROUP BY link)
    ) AS max_rows_per_link
FROM linked
