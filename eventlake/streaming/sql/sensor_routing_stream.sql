-- uses: deliveries_with_weather
SELECT message_id, CASE WHEN outcome = 'enriched' THEN 'enriched' ELSE 'reject' END AS route,
    nullif(outcome, 'enriched') AS detail, car_id, tire_pressure, fuel_efficiency, temperature, weather_condition
FROM deliveries_with_weather
UNION ALL
SELECT message_id, 'alarm', 'LowTirePressue', car_id, tire_pressure, fuel_efficiency, NULL, NULL
FROM deliveries_with_weather WHERE tire_pressure < 2
