-- uses: top_classes, labelled_predictions, label_phrases, caption_forms
SELECT event_id, class_id, phrase, trunc(score::DOUBLE * 100)::INT AS confidence_pct, template_no,
    format(form, phrase, confidence_pct) AS caption
FROM top_classes JOIN labelled_predictions USING (event_id) JOIN label_phrases USING (class_id)
JOIN caption_forms ON template_no = ('0x' || left(md5(event_id), 8))::BIGINT % 5
WHERE outcome = 'ok' AND NOT isnan(score)
QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY rank_no) = 1
