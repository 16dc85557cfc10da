-- Each distinct upload event with its type, URL and outcome so far.
WITH documents AS (
    SELECT DISTINCT event_id, make_timestamp(epoch_us(event_time)) AS event_time, event_type AS given_type,
        CASE WHEN try(json_type(body)) = 'OBJECT' AND NOT regexp_matches(
            regexp_replace(body, '"(\\.|[^"\\])*"', '""', 'g'), '(?i)nan|inf|,\s*[}\]]') THEN body::JSON END AS doc
    FROM cloud_events
), unwrapped AS (
    SELECT *, CASE WHEN given_type IS NULL THEN json_extract(doc, '$.data') ELSE doc END AS payload,
        coalesce(given_type, CASE WHEN json_type(doc, '$.eventType') = 'VARCHAR' AND json_type(doc, '$.data') <> 'NULL'
            THEN doc ->> '$.eventType' END) AS event_type
    FROM documents
)
SELECT event_id, event_time, event_type,
    regexp_replace(CASE
        WHEN event_type = 'aws.s3.object.created' AND json_type(payload, '$.bucket.name') = 'VARCHAR'
            AND json_type(payload, '$.object.key') = 'VARCHAR'
            THEN 'https://objects.example/' || (payload ->> '$.bucket.name') || '/' || (payload ->> '$.object.key')
        WHEN event_type = 'Microsoft.Storage.BlobCreated' AND json_type(payload, '$.url') = 'VARCHAR'
            THEN payload ->> '$.url'
    END, '^\s+|\s+$', '', 'g') AS url,
    CASE
        WHEN url IS NOT NULL THEN 'resolved'
        WHEN event_type NOT IN ('aws.s3.object.created', 'Microsoft.Storage.BlobCreated') THEN 'unsupported'
        ELSE 'malformed'
    END AS outcome
FROM unwrapped
