-- uses: notification_requests
SELECT request_id, record_index::INT AS record_index,
    coalesce(rec ->> '$.eventName', '') AS event_name,
    CASE WHEN (rec ->> '$.eventTime') LIKE '____-__-__T__:__:__%Z' THEN try_cast(rec ->> '$.eventTime' AS TIMESTAMP) END
        AS event_time,
    coalesce(rec ->> '$.awsRegion', '') AS region_name,
    coalesce(rec ->> '$.userIdentity.principalId', '') AS principal_id,
    coalesce(rec ->> '$.requestParameters.sourceIPAddress', '') AS source_ip,
    coalesce(rec ->> '$.s3.bucket.name', '') AS bucket,
    coalesce(rec ->> '$.s3.object.key', '') AS object_key,
    coalesce(try_cast(rec ->> '$.s3.object.size' AS BIGINT), 0) AS size_bytes,
    coalesce(rec ->> '$.s3.object.eTag', '') AS etag,
    coalesce(rec ->> '$.s3.object.versionId', '') AS version_id,
    coalesce(rec ->> '$.s3.object.sequencer', '') AS sequencer
FROM (
    SELECT request_id, unnest(records) AS rec, unnest(range(len(records))) AS record_index
    FROM notification_requests WHERE outcome = 'change'
)
