-- The master rows per rule.
SELECT rule_name, count(*) AS n FROM ${master_all} GROUP BY rule_name
