-- uses: object_inventory_merge, image_scores, label_lookup_build
WITH verdicts AS (
    SELECT url, bool_or(label IS NULL) AS has_unknown, arg_min(class_id, rank_no) AS best_class, max(score) AS best_score
    FROM image_scores LEFT JOIN label_lookup_build USING (class_id) WHERE rank_no <= 5 GROUP BY url
), outcomes AS (
    SELECT bucket, object_key, modified_at, best_class, best_score, CASE
        WHEN content IS NULL THEN 'fetch_failed'
        WHEN best_class IS NULL THEN 'bad_image'
        WHEN has_unknown THEN 'unknown_class'
        WHEN best_score <= 0 THEN 'not_confident'
        ELSE 'ok'
    END AS outcome
    FROM (SELECT *, 'https://objects.example/' || bucket || '/' || object_key AS url FROM object_inventory_merge)
    LEFT JOIN stored_objects USING (url) LEFT JOIN verdicts USING (url)
)
SELECT bucket, object_key, modified_at, outcome, class_id, label, CASE WHEN outcome = 'ok' THEN best_score END AS score
FROM outcomes LEFT JOIN label_lookup_build ON outcome = 'ok' AND class_id = best_class
