-- uses: notification_requests
SELECT topic_arn, subscribe_url, first(message ORDER BY received_at DESC, request_id DESC) AS message,
    count(*) AS requests, min(received_at) AS first_received_at, max(received_at) AS last_received_at
FROM notification_requests
WHERE outcome = 'subscription'
GROUP BY topic_arn, subscribe_url
