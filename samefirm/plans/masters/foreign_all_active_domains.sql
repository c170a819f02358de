-- The domains that Rule 2 covers.
WITH policy AS ${default_policy}
FROM ${rule2_domains_by_policy}
