-- All expected edges of the markets that lack one.
FROM ${expected_edges} SEMI JOIN ${relation_mismatch_pairs} USING (domain, countryCode)
