-- The edits per day and country once all have arrived.
SELECT
    CAST(make_timestamp(epoch_us(changed_at)) AS DATE) AS change_date,
    company_country,
    count(*) AS updates,
    count(*) FILTER (op = 'delete') AS deletes,
    count(*) FILTER (received_at > changed_at + INTERVAL 24 HOUR) AS late_updates
FROM (SELECT DISTINCT * FROM company_update)
GROUP BY ALL
