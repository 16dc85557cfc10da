-- uses: readings_with_weather
WITH enriched AS (
    SELECT *, time_bucket(INTERVAL 10 SECOND, enqueued_at) AS window_start,
        avg(fuel_efficiency::DOUBLE) OVER (PARTITION BY window_start, weather_condition) AS fuel_avg
    FROM readings_with_weather WHERE status = 'enriched'
)
SELECT message_id, 'LowFuelEfficiency' AS alarm_type, car_id, enqueued_at, fuel_efficiency AS measured, fuel_avg
FROM enriched
WHERE fuel_efficiency < fuel_avg AND epoch(window_start) + 10 <= (SELECT max(enqueued_time) - 60 FROM enriched)
UNION ALL
SELECT message_id, 'LowTirePressue', car_id, enqueued_at, tire_pressure, NULL
FROM readings_with_weather WHERE tire_pressure < 2
