-- The company table with its revenue text read as a number.
WITH records AS (FROM company)
FROM ${with_revenue}
