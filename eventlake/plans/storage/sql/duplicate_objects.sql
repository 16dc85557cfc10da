-- uses: object_inventory_merge
SELECT etag, size_bytes, count(*) AS copies, count(DISTINCT bucket) AS buckets, size_bytes * (copies - 1) AS spare_bytes,
    first(bucket ORDER BY modified_at, bucket, object_key) AS keep_bucket,
    first(object_key ORDER BY modified_at, bucket, object_key) AS keep_key
FROM object_inventory_merge
WHERE etag <> '' AND size_bytes > 0
GROUP BY etag, size_bytes
HAVING count(*) >= 2
