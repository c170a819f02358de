-- The 20 corrected companies with the most people, per attribute and country.
SELECT
    attribute,
    company_country,
    CAST(row_number() OVER queue AS INTEGER) AS queue_rank,
    company_id,
    total_count,
    count(DISTINCT new_value) AS proposed_values
FROM ${all_corrections}
GROUP BY attribute, company_country, company_id, total_count
WINDOW queue AS (PARTITION BY attribute, company_country ORDER BY total_count DESC, company_id)
QUALIFY queue_rank <= 20
