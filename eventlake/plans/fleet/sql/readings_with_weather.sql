-- Each well-formed message with the newest observation of its cell from the last two hours.
-- uses: telemetry_readings, complete_observations
SELECT r.*, o.observation_id, o.observed_at, o.temperature, o.weather_condition,
    CASE WHEN lat IS NULL THEN 'no_position' WHEN o.observation_id IS NULL THEN 'no_weather' ELSE 'enriched' END
        AS status
FROM telemetry_readings r
LEFT JOIN complete_observations o ON o.cell_lat = floor(r.lat) AND o.cell_lon = floor(r.lon)
    AND o.observed_at <= r.enqueued_at AND o.observed_at > r.enqueued_at - INTERVAL 2 HOUR
QUALIFY row_number() OVER (PARTITION BY r.message_id ORDER BY o.observed_at DESC, o.observation_id DESC) = 1
