-- The company rows that compete under Rule 3.
WITH policy AS ${default_policy}
FROM ${candidates_by_policy}
