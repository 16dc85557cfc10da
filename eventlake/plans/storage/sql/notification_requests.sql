-- Every request with its envelope, outcome and records. DuckDB's parser also accepts NaN and trailing commas.
WITH documents AS (
    SELECT *, CASE WHEN try(json_type(body)) = 'OBJECT' AND NOT regexp_matches(
        regexp_replace(body, '"(\\.|[^"\\])*"', '""', 'g'), '(?i)nan|inf|,\s*[}\]]') THEN body END AS doc
    FROM storage_notifications
), envelopes AS (
    SELECT *, doc ->> '$.Message' AS message_text, doc IS NOT NULL AND list_has_all(['VARCHAR', 'NULL'], json_type(doc, [
        '$.Type', '$.MessageId', '$.TopicArn', '$.Subject', '$.Message', '$.Timestamp', '$.SubscribeURL'
    ])) AS well_formed
    FROM documents
), messages AS (
    SELECT *, CASE WHEN try(json_type(message_text)) = 'OBJECT' AND NOT regexp_matches(
        regexp_replace(message_text, '"(\\.|[^"\\])*"', '""', 'g'), '(?i)nan|inf|,\s*[}\]]') THEN message_text END AS msg,
        json_extract(msg, '$.Records[*]') AS records
    FROM envelopes
), misfits AS (
    SELECT request_id FROM (SELECT request_id, unnest(records) AS rec FROM messages)
    WHERE NOT list_has_all(['OBJECT', 'NULL'], json_type(rec, [
            '$', '$.userIdentity', '$.requestParameters', '$.responseElements', '$.s3', '$.s3.bucket',
            '$.s3.bucket.ownerIdentity', '$.s3.object']))
        OR NOT list_has_all(['VARCHAR', 'NULL'], json_type(rec, [
            '$.eventVersion', '$.eventSource', '$.awsRegion', '$.eventTime', '$.eventName',
            '$.userIdentity.principalId', '$.requestParameters.sourceIPAddress', '$.s3.s3SchemaVersion',
            '$.s3.configurationId', '$.s3.bucket.name', '$.s3.bucket.ownerIdentity.principalId', '$.s3.bucket.arn',
            '$.s3.object.key', '$.s3.object.eTag', '$.s3.object.versionId', '$.s3.object.sequencer']))
        OR NOT list_has_all(['VARCHAR', 'NULL'], json_type(rec, '$.responseElements.*'))
        OR json_type(rec, '$.s3.object.size') NOT IN ('BIGINT', 'UBIGINT', 'NULL')
)
SELECT request_id, make_timestamp(epoch_us(received_at)) AS received_at, body, well_formed, records,
    CASE WHEN well_formed THEN coalesce(doc ->> '$.Type', '') END AS envelope_type,
    CASE WHEN well_formed THEN coalesce(doc ->> '$.MessageId', '') END AS notification_id,
    CASE WHEN well_formed THEN coalesce(doc ->> '$.TopicArn', '') END AS topic_arn,
    CASE WHEN well_formed THEN coalesce(doc ->> '$.Subject', '') END AS subject,
    CASE WHEN well_formed THEN coalesce(message_text, '') END AS message,
    CASE WHEN well_formed THEN coalesce(doc ->> '$.SubscribeURL', '') END AS subscribe_url,
    CASE WHEN well_formed AND (doc ->> '$.Timestamp') LIKE '____-__-__T__:__:__%Z'
        THEN try_cast(doc ->> '$.Timestamp' AS TIMESTAMP) END AS sent_at,
    CASE
        WHEN NOT well_formed THEN 'bad_envelope'
        WHEN envelope_type = 'SubscriptionConfirmation' THEN 'subscription'
        WHEN msg IS NULL OR json_type(msg, '$.Records') NOT IN ('ARRAY', 'NULL')
            OR request_id IN (SELECT request_id FROM misfits) THEN 'bad_message'
        WHEN len(records) > 0 THEN 'change'
        ELSE 'no_records'
    END AS outcome
FROM messages
