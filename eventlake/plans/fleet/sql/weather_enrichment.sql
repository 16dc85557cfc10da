-- uses: readings_with_weather
SELECT message_id, car_id, enqueued_at, status, observation_id, temperature, weather_condition
FROM readings_with_weather
