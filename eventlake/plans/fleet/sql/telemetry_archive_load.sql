WITH messages AS (
    SELECT message_id, partition_no, make_timestamp(enqueued_time * 1000000) AS enqueued_at,
        make_timestamp(epoch_us(landed_at))::DATE AS landed_on, coalesce(octet_length(body), 0) AS bytes,
        count(*) AS deliveries
    FROM fleet_messages GROUP BY ALL
)
SELECT enqueued_at::DATE AS enqueue_date, partition_no, count(*) AS messages, sum(bytes)::BIGINT AS body_bytes,
    count(*) FILTER (landed_on > enqueued_at::DATE) AS late_messages, sum(deliveries - 1)::BIGINT AS repeats_dropped,
    min(enqueued_at) AS first_enqueued_at, max(enqueued_at) AS last_enqueued_at
FROM messages
GROUP BY enqueue_date, partition_no
