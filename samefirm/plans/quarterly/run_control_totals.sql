-- The six counts for signing a run off.
UNPIVOT (
    SELECT
        count(*) FILTER (rule_name = 'Rule - 1') AS "Rule - 1",
        count(*) FILTER (rule_name = 'Rule - 2') AS "Rule - 2",
        count(*) FILTER (rule_name = 'Rule - 3') AS "Rule - 3",
        count(naics) AS naics_merged,
        ${contact_lookup_count} AS lookup_rows,
        (SELECT count(DISTINCT primary_domain) FROM ${duplicated_master_rows}) AS duplicate_domains
    FROM ${master_with_naics}
) ON COLUMNS(*) INTO NAME metric VALUE n
