-- uses: ordered_changes
SELECT bucket, object_key, size_bytes, etag, event_time AS modified_at, sequencer
FROM ordered_changes
QUALIFY version_no = max(version_no) OVER (PARTITION BY bucket, object_key) AND is_creation
