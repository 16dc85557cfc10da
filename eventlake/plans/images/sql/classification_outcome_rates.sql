-- uses: classified_events
SELECT event_time::DATE AS event_date,
    CASE event_type WHEN 'aws.s3.object.created' THEN 'bucket' WHEN 'Microsoft.Storage.BlobCreated' THEN 'blob'
        ELSE 'other' END AS provider,
    outcome, count(*) AS event_count, count(DISTINCT url) AS urls,
    count(*) / sum(count(*)) OVER (PARTITION BY event_date, provider) AS outcome_share
FROM classified_events
GROUP BY event_date, provider, outcome
