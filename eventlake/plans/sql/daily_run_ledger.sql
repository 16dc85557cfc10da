-- uses: deliveries_with_weather, notification_requests, classified_events
SELECT job_name, run_date, outcome, count(*) AS inputs
FROM (
    SELECT 'fleet' AS job_name, landed_at::DATE AS run_date, outcome FROM deliveries_with_weather
    UNION ALL SELECT 'storage', received_at::DATE, outcome FROM notification_requests
    UNION ALL SELECT 'classify', event_time::DATE, outcome FROM classified_events
)
GROUP BY ALL
