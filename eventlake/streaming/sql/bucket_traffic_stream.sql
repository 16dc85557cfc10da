-- uses: complete_records
SELECT bucket, date_trunc('hour', event_time) AS hour_start,
    count(*) FILTER (is_creation) AS creations, count(*) FILTER (NOT is_creation) AS removals,
    coalesce(sum(size_bytes) FILTER (is_creation), 0)::BIGINT AS uploaded_bytes,
    max(size_bytes) FILTER (is_creation) AS largest_upload_bytes
FROM (SELECT DISTINCT bucket, object_key, sequencer, event_name, event_time, size_bytes, is_creation FROM complete_records)
GROUP BY bucket, hour_start
