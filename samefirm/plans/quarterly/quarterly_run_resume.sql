-- The rows, with and without repeats, of a run's main tables.
FROM (
    SELECT 'master_with_naics', count(*), count(DISTINCT t) FROM ${master_with_naics} AS t
    UNION ALL
    SELECT 'contact_lookup', count(*), count(DISTINCT t) FROM ${contact_lookup} AS t
    UNION ALL
    SELECT 'master_relations', count(*), count(DISTINCT t) FROM ${master_relations} AS t
    UNION ALL
    SELECT 'sibling_relations', count(*), count(DISTINCT t) FROM ${sibling_relations} AS t
    UNION ALL
    SELECT 'employee_count_delivery', count(*), count(DISTINCT t)
    FROM ${employee_count_delivery} AS t
    UNION ALL
    SELECT 'revenue_delivery', count(*), count(DISTINCT t) FROM ${revenue_delivery} AS t
    UNION ALL
    SELECT 'logo_delivery', count(*), count(DISTINCT t) FROM ${logo_delivery} AS t
    UNION ALL
    SELECT 'naics_delivery', count(*), count(DISTINCT t) FROM ${naics_delivery} AS t
    UNION ALL
    SELECT 'relationship_delivery', count(*), count(DISTINCT t) FROM ${relationship_delivery} AS t
) AS counts(output_name, row_count, distinct_rows)
