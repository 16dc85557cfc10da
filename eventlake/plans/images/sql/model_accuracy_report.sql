-- uses: graded_images
SELECT reviewed_uid, count(*) AS images, count(*) FILTER (is_top1) AS top1_hits, count(*) FILTER (is_top5) AS top5_hits,
    (SELECT count(*) FROM graded_images o WHERE o.best_uid = g.reviewed_uid AND NOT o.is_top1) AS false_claims,
    (
        SELECT best_class FROM graded_images m WHERE m.reviewed_uid = g.reviewed_uid AND NOT m.is_top1
        GROUP BY best_class ORDER BY count(*) DESC, best_class LIMIT 1
    ) AS confused_with
FROM graded_images g
GROUP BY reviewed_uid
