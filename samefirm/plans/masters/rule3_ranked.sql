-- The Rule 3 candidates with their counts and rank.
WITH policy AS ${default_policy},
candidate AS ${candidates_by_policy}
FROM ${ranking_by_policy}
