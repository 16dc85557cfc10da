-- uses: classified_events
SELECT event_id, url AS media_url, phrase, confidence_pct, caption FROM classified_events WHERE outcome = 'ok'
