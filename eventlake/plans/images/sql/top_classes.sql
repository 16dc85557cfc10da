SELECT event_id, row_number() OVER (PARTITION BY event_id ORDER BY score DESC, class_id DESC)::INT AS rank_no,
    class_id, score
FROM (
    SELECT event_id, unnest(scores) AS score, unnest(range(len(scores)))::INT AS class_id
    FROM (SELECT DISTINCT event_id, scores FROM score_vectors)
)
WHERE score IS NOT NULL
QUALIFY rank_no <= 5
