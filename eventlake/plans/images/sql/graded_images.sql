-- Each valid, hand-labelled image with the model's best class and whether the model hit its label.
-- uses: image_scores, label_lookup_build
SELECT url, reviewed_uid, max(score) AS best_score, arg_min(class_id, rank_no) AS best_class,
    max(uid) FILTER (rank_no = 1) AS best_uid, best_uid IS NOT DISTINCT FROM reviewed_uid AS is_top1,
    coalesce(bool_or(uid = reviewed_uid), false) AS is_top5
FROM stored_objects JOIN image_scores USING (url) LEFT JOIN label_lookup_build USING (class_id)
WHERE reviewed_uid IS NOT NULL AND rank_no <= 5
GROUP BY url, reviewed_uid
