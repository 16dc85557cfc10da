-- uses: fuel_window_stats
SELECT * FROM fuel_window_stats
WHERE epoch(window_start) + 10 <= (SELECT max(enqueued_time) - 60 FROM enriched_messages)
