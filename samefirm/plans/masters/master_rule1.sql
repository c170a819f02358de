-- The masters by Rule 1.
FROM ${master_all} WHERE rule_name = 'Rule - 1'
