-- uses: notification_requests
SELECT topic_arn, count(*) AS requests,
    count(nullif(notification_id, '')) - count(DISTINCT nullif(notification_id, '')) AS redeliveries,
    count(*) FILTER (outcome = 'subscription') AS subscriptions,
    count(*) FILTER (outcome IN ('bad_message', 'no_records')) AS rejected,
    coalesce(sum(len(records) - 1) FILTER (outcome = 'change'), 0)::BIGINT AS skipped_records,
    avg((epoch_us(received_at) - epoch_us(sent_at)) / 1000) AS mean_delay_ms,
    max((epoch_us(received_at) - epoch_us(sent_at)) / 1000) AS max_delay_ms
FROM notification_requests
WHERE well_formed
GROUP BY topic_arn
