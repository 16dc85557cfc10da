-- uses: object_inventory_merge
SELECT bucket, left(object_key, cut) AS prefix, (length(prefix) - length(replace(prefix, '/', '')))::INT AS depth,
    count(*) AS objects, sum(size_bytes)::BIGINT AS total_bytes, max(size_bytes) AS largest_bytes,
    max(modified_at) AS last_modified_at
FROM (SELECT *, unnest(range(length(object_key) + 1)) AS cut FROM object_inventory_merge)
WHERE cut = 0 OR substr(object_key, cut, 1) = '/'
GROUP BY bucket, prefix
