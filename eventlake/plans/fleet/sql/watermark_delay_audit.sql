WITH fronts AS (
    SELECT partition_no, floor(enqueued_time / 10) * 10 + 10 AS window_end,
        max(enqueued_time) OVER (ORDER BY epoch_us(landed_at) RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS front
    FROM enriched_messages
)
SELECT partition_no, delay_seconds, count(*) AS messages,
    count(*) FILTER (window_end <= front - delay_seconds) AS lost, lost / messages AS lost_share
FROM (SELECT *, unnest([0, 10, 30, 60, 120, 300, 3600]) AS delay_seconds FROM fronts)
GROUP BY partition_no, delay_seconds
