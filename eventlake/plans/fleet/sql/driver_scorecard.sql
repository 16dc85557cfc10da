-- uses: readings_with_weather, driver_enrichment
WITH gaps AS (
    SELECT message_id, tire_pressure, CASE WHEN status = 'enriched' THEN fuel_efficiency - avg(fuel_efficiency::DOUBLE)
        OVER (PARTITION BY time_bucket(INTERVAL 10 SECOND, enqueued_at), weather_condition) END AS gap
    FROM readings_with_weather
)
SELECT driver_id, count(*) AS readings, count(DISTINCT car_id) AS cars,
    count(*) FILTER (tire_pressure < 2) AS pressure_alarms, count(gap) AS compared,
    count(*) FILTER (gap < 0) AS fuel_alarms, fuel_alarms / nullif(compared, 0) AS fuel_alarm_share
FROM gaps JOIN driver_enrichment USING (message_id)
GROUP BY driver_id
