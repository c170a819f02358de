-- The masters by Rule 2.
FROM ${master_all} WHERE rule_name = 'Rule - 2'
