-- uses: notification_requests, object_records_all
SELECT request_id, outcome, topic_arn, bucket, object_key, size_bytes
FROM notification_requests LEFT JOIN (SELECT * FROM object_records_all WHERE record_index = 0) USING (request_id)
