-- uses: enriched_readings
SELECT message_id, time_bucket(INTERVAL 10 SECOND, landed_at) AS batch_start, car_id, 'LowFuelEfficiency' AS alarm_type,
    weather_condition, fuel_efficiency,
    avg(fuel_efficiency::DOUBLE) OVER (PARTITION BY batch_start, weather_condition) AS fuel_avg
FROM enriched_readings
WHERE weather_condition IS NOT NULL
QUALIFY fuel_efficiency < fuel_avg
