-- The usable weather observations, with their cell.
SELECT DISTINCT observation_id, floor(latitude)::INT AS cell_lat, floor(longitude)::INT AS cell_lon,
    make_timestamp(epoch_us(observed_at)) AS observed_at, make_timestamp(epoch_us(received_at)) AS received_at,
    temperature, weather_condition
FROM weather_observations
WHERE abs(latitude) <= 90 AND abs(longitude) <= 180
    AND observed_at IS NOT NULL AND temperature IS NOT NULL AND weather_condition IS NOT NULL
