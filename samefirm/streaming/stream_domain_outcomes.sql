-- The domains' outcomes once all edits have arrived.
WITH edited AS ${company_updates_merge}
FROM (WITH company AS (FROM edited) FROM ${domain_rule_outcomes})
