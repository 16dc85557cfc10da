-- Each distinct upload event with its final outcome and, if that is 'ok', its best class and caption.
-- uses: resolved_events, image_scores, label_phrases, caption_forms
WITH verdicts AS (
    SELECT url, bool_or(phrase IS NULL) AS has_unknown, arg_min(class_id, rank_no) AS best_class, max(score) AS best_score
    FROM image_scores LEFT JOIN label_phrases USING (class_id) WHERE rank_no <= 5 GROUP BY url
), outcomes AS (
    SELECT event_id, event_time, event_type, url, best_class, best_score, CASE
        WHEN e.outcome <> 'resolved' THEN e.outcome
        WHEN content IS NULL THEN 'fetch_failed'
        WHEN best_class IS NULL THEN 'bad_image'
        WHEN has_unknown THEN 'unknown_class'
        WHEN best_score <= 0 THEN 'not_confident'
        ELSE 'ok'
    END AS outcome
    FROM resolved_events e LEFT JOIN stored_objects USING (url) LEFT JOIN verdicts USING (url)
)
SELECT event_id, event_time, event_type, url, outcome, class_id, noun, phrase,
    CASE WHEN outcome = 'ok' THEN best_score END AS score, trunc(score::DOUBLE * 100)::INT AS confidence_pct,
    format(form, phrase, confidence_pct) AS caption
FROM outcomes
LEFT JOIN label_phrases ON outcome = 'ok' AND class_id = best_class
JOIN caption_forms ON template_no = ('0x' || left(md5(event_id), 8))::BIGINT % 5
