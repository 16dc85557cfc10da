-- uses: telemetry_deliveries, weather_service_calls, driver_enrichment
SELECT message_id, CASE WHEN error IS NOT NULL THEN 'bad_body' WHEN status = 200 THEN 'enriched' ELSE 'call_failed' END AS route,
    status, d.car_id, CASE WHEN status = 200 THEN driver_id END AS driver_id,
    tire_pressure, fuel_efficiency, temperature, weather_condition
FROM telemetry_deliveries d
LEFT JOIN weather_service_calls USING (message_id)
LEFT JOIN driver_enrichment USING (message_id)
UNION ALL
SELECT message_id, 'alarm', NULL, car_id, NULL, tire_pressure, fuel_efficiency, NULL, NULL
FROM telemetry_deliveries WHERE tire_pressure < 2
