-- uses: image_scores
SELECT url, CASE WHEN content IS NULL THEN 'no_content' WHEN best_class IS NULL THEN 'bad_image' ELSE 'scored' END AS status,
    best_class, best_score, entropy
FROM stored_objects LEFT JOIN (
    SELECT url, arg_min(class_id, rank_no) AS best_class, max(score) AS best_score,
        -sum(score::DOUBLE * ln(score::DOUBLE)) AS entropy
    FROM image_scores WHERE score > 0 GROUP BY url
) USING (url)
