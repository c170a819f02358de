-- Each company's distinct revenue texts, read as units.
SELECT DISTINCT company_id, actual_revenue, revenue_state AS state, revenue_units AS revenue
FROM ${company_with_revenue}
