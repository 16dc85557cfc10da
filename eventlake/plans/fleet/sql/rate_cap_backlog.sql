WITH arrivals AS (
    SELECT partition_no, floor(epoch(landed_at) / 10)::BIGINT AS trigger_no, count(*) AS landed
    FROM enriched_messages GROUP BY ALL
), levels AS (
    SELECT *, sum(landed) OVER (PARTITION BY partition_no, rate_cap ORDER BY trigger_no) - rate_cap * trigger_no AS level
    FROM (SELECT *, unnest([10, 25, 50, 100, 200, 400, 1000]) AS rate_cap FROM arrivals)
), queues AS (
    SELECT *, level - min(level - landed) OVER (PARTITION BY partition_no, rate_cap ORDER BY trigger_no) AS waiting
    FROM levels
)
SELECT partition_no, rate_cap, sum(landed)::BIGINT AS messages,
    greatest(max(waiting) - rate_cap, 0)::BIGINT AS peak_backlog,
    ceil(peak_backlog / rate_cap)::BIGINT * 10 AS longest_wait_seconds
FROM queues
GROUP BY partition_no, rate_cap
