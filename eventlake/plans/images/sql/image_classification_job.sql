-- uses: classified_events
SELECT event_id, outcome,
    CASE
        WHEN outcome = 'ok' THEN 200
        WHEN outcome IN ('fetch_failed', 'not_confident') THEN 503
        WHEN outcome <> 'unsupported' THEN 500
    END AS status,
    url, class_id, phrase, confidence_pct, caption
FROM classified_events
