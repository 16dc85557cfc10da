-- uses: telemetry_readings, complete_observations
WITH newest AS (
    SELECT * FROM complete_observations
    QUALIFY row_number() OVER (PARTITION BY cell_lat, cell_lon ORDER BY observed_at DESC, observation_id DESC) = 1
)
SELECT message_id, car_id,
    CASE WHEN lat IS NULL THEN 400 WHEN observation_id IS NULL THEN 404 ELSE 200 END AS status,
    temperature, weather_condition
FROM telemetry_readings LEFT JOIN newest ON cell_lat = floor(lat) AND cell_lon = floor(lon)
