-- uses: graded_images
SELECT threshold_pct, (SELECT count(*) FROM graded_images) AS images, count(url) AS accepted,
    count(url) FILTER (is_top1) AS correct, correct / nullif(accepted, 0) AS accuracy
FROM (SELECT unnest(range(0, 100, 10))::INT AS threshold_pct)
LEFT JOIN graded_images ON best_score::DOUBLE > threshold_pct / 100
GROUP BY threshold_pct
