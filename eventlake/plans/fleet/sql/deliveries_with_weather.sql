-- Every raw delivery with its message's weather and outcome.
-- uses: telemetry_deliveries, readings_with_weather
SELECT d.*, w.temperature, w.weather_condition, coalesce(w.status, 'bad_body') AS outcome
FROM telemetry_deliveries d LEFT JOIN readings_with_weather w USING (message_id)
