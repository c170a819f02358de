-- The first 100 rows of the relationship delivery.
FROM ${relationship_delivery} ORDER BY ALL NULLS FIRST LIMIT 100
