-- uses: object_version_history
WITH effects AS (
    SELECT bucket, date_trunc('hour', changed_at) AS hour_start, change_kind,
        (size_bytes IS NOT NULL)::INT - (lag(size_bytes) OVER history IS NOT NULL)::INT AS objects,
        coalesce(size_bytes, 0) - coalesce(lag(size_bytes) OVER history, 0) AS bytes
    FROM object_version_history
    WINDOW history AS (PARTITION BY bucket, object_key ORDER BY version_no)
)
SELECT bucket, hour_start, count(*) FILTER (change_kind <> 'remove') AS creations,
    count(*) FILTER (change_kind = 'remove') AS removals, sum(bytes)::BIGINT AS net_bytes,
    (sum(sum(objects)) OVER so_far)::BIGINT AS live_objects, (sum(sum(bytes)) OVER so_far)::BIGINT AS live_bytes
FROM effects
GROUP BY bucket, hour_start
WINDOW so_far AS (PARTITION BY bucket ORDER BY hour_start)
