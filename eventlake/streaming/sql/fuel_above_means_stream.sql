-- uses: enriched_readings
WITH means AS (
    SELECT enqueued_at::DATE::TIMESTAMP AS day_start, weather_condition, avg(fuel_efficiency::DOUBLE) AS fuel_avg
    FROM enriched_readings GROUP BY ALL
)
SELECT message_id, day_start AS window_start, weather_condition, enqueued_at, car_id, latitude, longitude,
    tire_pressure, fuel_efficiency, fuel_avg
FROM enriched_readings JOIN means USING (weather_condition)
WHERE fuel_efficiency > fuel_avg AND epoch(day_start) + 86400 <= (SELECT max(enqueued_time) - 60 FROM enriched_messages)
