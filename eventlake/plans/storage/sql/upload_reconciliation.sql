-- uses: complete_records, cloud_event_urls
WITH notified AS (
    SELECT DISTINCT 'https://objects.example/' || bucket || '/' || object_key AS url FROM complete_records WHERE is_creation
), announced AS (
    SELECT DISTINCT url FROM cloud_event_urls WHERE url IS NOT NULL
), kept AS (
    SELECT url FROM stored_objects WHERE content IS NOT NULL
)
SELECT url, notified.url IS NOT NULL AS is_notified, announced.url IS NOT NULL AS is_announced,
    kept.url IS NOT NULL AS is_stored
FROM notified FULL JOIN announced USING (url) FULL JOIN kept USING (url)
WHERE starts_with(url, 'https://objects.example/') AND ends_with(url, '.pgm')
    AND NOT (is_notified AND is_announced AND is_stored)
