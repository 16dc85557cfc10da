-- uses: top_classes, label_lookup_build
SELECT class_id, count(*) AS failed_events, count(*) FILTER (rank_no = 1) AS as_best,
    count(*) FILTER (causes = 1) AS sole_cause, count(*) FILTER (isnan(score) OR score <= 0) AS not_above_zero,
    make_timestamp(epoch_us(min(scored_at))) AS first_seen_at
FROM (SELECT *, count(*) OVER (PARTITION BY event_id) AS causes FROM top_classes ANTI JOIN label_lookup_build USING (class_id))
JOIN (SELECT DISTINCT event_id, scored_at FROM score_vectors) USING (event_id)
GROUP BY class_id
