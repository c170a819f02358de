-- The master table of the edited companies, chosen from scratch.
WITH edited AS ${company_updates_merge}
FROM (WITH company AS (FROM edited) FROM ${master_all})
