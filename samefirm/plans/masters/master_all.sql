-- The master table.
WITH policy AS ${default_policy}
FROM ${masters_by_policy}
