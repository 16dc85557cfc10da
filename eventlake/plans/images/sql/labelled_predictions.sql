-- uses: top_classes, label_lookup_build
WITH failed AS (
    SELECT DISTINCT event_id FROM top_classes ANTI JOIN label_lookup_build USING (class_id)
), kept AS (
    SELECT event_id, count(*) AS classes, string_agg(label, '|' ORDER BY rank_no) AS label_list,
        max(score::DOUBLE) AS best_score, sum(score::DOUBLE) AS score_sum
    FROM top_classes JOIN label_lookup_build USING (class_id) ANTI JOIN failed USING (event_id)
    WHERE score > 0 AND NOT isnan(score) GROUP BY event_id
)
SELECT event_id,
    CASE WHEN failed.event_id IS NOT NULL THEN 'unknown_class' WHEN classes IS NULL THEN 'not_confident' ELSE 'ok' END
        AS outcome,
    coalesce(classes, 0)::INT AS predictions, label_list, best_score, score_sum
FROM (SELECT DISTINCT event_id FROM score_vectors) LEFT JOIN failed USING (event_id) LEFT JOIN kept USING (event_id)
