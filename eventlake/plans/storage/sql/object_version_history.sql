-- uses: ordered_changes
SELECT bucket, object_key, version_no,
    CASE WHEN NOT is_creation THEN 'remove' WHEN lag(is_creation) OVER history THEN 'overwrite' ELSE 'create' END
        AS change_kind,
    CASE WHEN is_creation THEN size_bytes END AS size_bytes,
    event_time AS changed_at, lead(event_time) OVER history AS superseded_at, principal_id
FROM ordered_changes
WINDOW history AS (PARTITION BY bucket, object_key ORDER BY version_no)
