-- uses: resolved_events
SELECT event_id, url, content IS NOT NULL AS fetched, octet_length(content) AS size_bytes,
    sha256(content) AS content_sha256
FROM resolved_events LEFT JOIN stored_objects USING (url)
WHERE outcome = 'resolved'
