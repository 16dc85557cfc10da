-- uses: classified_events
SELECT event_date, row_number() OVER (PARTITION BY event_date ORDER BY images DESC, noun)::INT AS rank_no,
    noun, images, event_count, best_score, example_url
FROM (
    SELECT event_time::DATE AS event_date, noun, count(DISTINCT url) AS images, count(*) AS event_count,
        max(score) AS best_score, first(url ORDER BY score DESC, url) AS example_url
    FROM classified_events WHERE outcome = 'ok' AND event_time IS NOT NULL GROUP BY event_date, noun
)
QUALIFY rank_no <= 10
