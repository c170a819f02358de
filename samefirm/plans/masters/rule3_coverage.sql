-- The Rule 3 candidates with their counts.
SELECT * EXCLUDE (rn) FROM ${rule3_ranked}
