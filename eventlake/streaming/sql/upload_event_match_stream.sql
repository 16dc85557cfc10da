-- uses: complete_records, resolved_events
WITH uploads AS (
    SELECT DISTINCT 'https://objects.example/' || bucket || '/' || object_key AS url, event_time AS uploaded_at
    FROM complete_records WHERE is_creation
)
SELECT event_id, uploaded_at, url, floor((epoch_us(event_time) - epoch_us(uploaded_at)) / 1000)::BIGINT AS lag_ms
FROM uploads JOIN resolved_events USING (url)
WHERE abs(epoch_us(event_time) - epoch_us(uploaded_at)) <= 60000000
