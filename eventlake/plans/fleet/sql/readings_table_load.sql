-- uses: enriched_readings
SELECT message_id, enqueued_at, car_id, latitude, longitude, tire_pressure, fuel_efficiency, weather_condition
FROM enriched_readings
