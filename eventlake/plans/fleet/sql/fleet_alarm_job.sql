-- uses: deliveries_with_weather, driver_enrichment
WITH raised AS (
    SELECT message_id, 'LowTirePressue' AS alarm_type, weather_condition, tire_pressure AS measured
    FROM deliveries_with_weather WHERE tire_pressure < 2
    UNION ALL
    SELECT message_id, 'LowFuelEfficiency', weather_condition, fuel_efficiency
    FROM deliveries_with_weather WHERE outcome = 'enriched'
    QUALIFY fuel_efficiency < avg(fuel_efficiency::DOUBLE)
        OVER (PARTITION BY time_bucket(INTERVAL 10 SECOND, enqueued_at), weather_condition)
)
SELECT message_id, alarm_type, car_id, driver_id, enqueued_at, weather_condition, measured
FROM raised JOIN driver_enrichment USING (message_id)
