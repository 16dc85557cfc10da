-- uses: compared_readings
SELECT message_id, weather_condition, enqueued_at, car_id, latitude, longitude, tire_pressure, fuel_efficiency, fuel_avg
FROM compared_readings
WHERE fuel_efficiency > fuel_avg AND epoch(window_start) + 10 <= (SELECT max(enqueued_time) - 60 FROM enriched_messages)
