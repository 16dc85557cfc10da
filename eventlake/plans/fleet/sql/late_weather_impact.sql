-- uses: readings_with_weather, complete_observations
WITH live AS (
    SELECT r.enqueued_at, o.weather_condition AS live_condition, r.weather_condition AS final_condition
    FROM readings_with_weather r
    LEFT JOIN complete_observations o ON o.cell_lat = floor(r.lat) AND o.cell_lon = floor(r.lon)
        AND o.observed_at <= r.enqueued_at AND o.observed_at > r.enqueued_at - INTERVAL 2 HOUR
        AND o.received_at <= r.enqueued_at
    WHERE r.lat IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY r.message_id ORDER BY o.observed_at DESC, o.observation_id DESC) = 1
)
SELECT enqueued_at::DATE AS enqueue_date, live_condition, final_condition, count(*) AS readings FROM live GROUP BY ALL
