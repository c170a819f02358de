-- The masters by Rule 3.
FROM ${master_all} WHERE rule_name = 'Rule - 3'
