-- uses: object_scoring
SELECT sha256(content) AS content_sha256, min(make_timestamp(epoch_us(stored_at))::DATE) AS first_load_date,
    count(*) AS objects, min(status) AS status, min(best_class) AS best_class, min(best_score) AS best_score
FROM stored_objects JOIN object_scoring USING (url)
WHERE content IS NOT NULL
GROUP BY content_sha256
