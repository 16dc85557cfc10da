-- uses: notification_requests, object_records_all
SELECT request_id, received_at, bucket, object_key, size_bytes, event_name
FROM notification_requests JOIN object_records_all USING (request_id)
WHERE record_index = 0
