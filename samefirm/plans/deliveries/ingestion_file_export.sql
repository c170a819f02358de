-- The records that the employee-count ingestion file holds.
FROM ${employee_count_delivery}
