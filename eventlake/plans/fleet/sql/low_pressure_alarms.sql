-- uses: telemetry_deliveries
SELECT message_id, car_id, enqueued_at, tire_pressure, sent_pressure IS NOT NULL AS pressure_sent,
    json_object('ID', car_id, 'Type', 'LowTirePressue')::VARCHAR AS alarm_body
FROM telemetry_deliveries
WHERE tire_pressure < 2
