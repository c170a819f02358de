-- The corrections of employee counts, revenues and logos, with values as text.
WITH offer AS (WITH records AS ${master_all} FROM ${attribute_values} WHERE usable),
holding AS (WITH records AS ${live_company} FROM ${attribute_values})
FROM ${disagreements}
