-- uses: object_version_history
WITH uploads AS (
    SELECT *, lead(change_kind) OVER (PARTITION BY bucket, object_key ORDER BY version_no) AS ending,
        CASE WHEN superseded_at < changed_at THEN 0 ELSE epoch(superseded_at - changed_at) END AS lifetime
    FROM object_version_history
    QUALIFY change_kind <> 'remove'
)
SELECT bucket, count(*) AS uploads, count(*) FILTER (ending = 'overwrite') AS overwritten,
    count(*) FILTER (ending = 'remove') AS removed, count(*) FILTER (lifetime < 3600) AS brief_uploads,
    coalesce(sum(size_bytes) FILTER (lifetime < 3600), 0)::BIGINT AS brief_bytes, avg(lifetime) AS mean_lifetime_seconds
FROM uploads
GROUP BY bucket
