-- uses: resolved_events
SELECT event_id, event_type, outcome, url FROM resolved_events
