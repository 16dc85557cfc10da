-- uses: readings_with_weather
SELECT message_id, car_id, observation_id, observed_at, temperature, weather_condition
FROM readings_with_weather
WHERE status = 'enriched'
