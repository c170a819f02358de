-- What the corrections touch, with subtotals.
SELECT
    attribute,
    rule_name,
    company_country,
    count(*) AS corrections,
    count(DISTINCT company_id) AS companies,
    count(DISTINCT primary_domain) AS domains,
    CAST(
        coalesce(list_sum([entry[2] FOR entry IN list(DISTINCT [company_id, total_count])]), 0)
        AS BIGINT
    ) AS people
FROM ${all_corrections}
GROUP BY ROLLUP (attribute, rule_name, company_country)
