-- uses: telemetry_deliveries
SELECT message_id, enqueued_at, car_id, latitude, longitude, tire_pressure, fuel_efficiency, error
FROM telemetry_deliveries
