-- uses: telemetry_deliveries, compared_readings
SELECT message_id, 'LowTirePressue' AS alarm_type, car_id, tire_pressure AS measured, enqueued_at
FROM telemetry_deliveries WHERE tire_pressure < 2
UNION ALL
SELECT message_id, 'LowFuelEfficiency', car_id::VARCHAR, fuel_efficiency, enqueued_at
FROM compared_readings WHERE fuel_efficiency < fuel_avg
